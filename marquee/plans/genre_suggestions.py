"""Genres for shows that have none, learned from the words of titles and synopses.

A multinomial logistic regression over hashed words names the likeliest genre.  Some shows with
genres are kept back from the fit: they choose how strongly the model is held to the plain shares
of genres, and turn its confidence into the share of shows that do have the named genre.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from marquee.operators.records import current_records
from marquee.operators.word_model import fit_word_models, likeliest
from marquee.plans.cleaning import build_clean_catalog, write_parquet
from marquee.session import materialize, work_dir
from marquee.sources.tables import load_catalog

WORD_SLOTS = 1 << 13
# From a model that knows little more than how common genres are to one led by single words.
PENALTIES = (100.0, 0.3, 0.03)


@dataclass
class GenreModel:
    labels: list[str]
    weights: np.ndarray  # labels x word slots, the last of which stands in every show
    calibration: IsotonicRegressionModel


def shows_with_genres(spark: SparkSession, source: str) -> DataFrame:
    """(show_id, name, overview, genres) per show of the clean catalog; genres is empty for shows without one."""
    tables = load_catalog(spark, source)
    current = materialize(current_records(tables.shows), "current_shows")
    catalog = build_clean_catalog(tables, current)
    genres = catalog.genre_links.groupBy("show_id").agg(F.array_sort(F.collect_set("genre_name")).alias("genres"))
    return (catalog.shows.select("show_id")
            .join(current.select("show_id", "name", "overview"), "show_id")
            .join(genres, "show_id", "left")
            .withColumn("genres", F.coalesce("genres", F.array().cast("array<string>"))))


@F.arrow_udf(ArrayType(IntegerType()))
def _slots(features: pa.Array) -> pa.Array:
    return features.field("indices")


def _with_words(shows: DataFrame) -> DataFrame:
    """Add words, the slots of the words in title and synopsis, and one slot more that every show has."""
    words = F.split(F.lower(F.concat_ws(" ", "name", "overview")), r"[^\p{L}\p{N}]+")
    rows = shows.withColumn("_words", F.array_remove(words, ""))
    hashed = HashingTF(numFeatures=WORD_SLOTS, binary=True, inputCol="_words", outputCol="_features").transform(rows)
    return hashed.withColumn("words", F.array_append(_slots("_features"), F.lit(WORD_SLOTS))).drop("_words", "_features")


def _named(rows: DataFrame, weights: np.ndarray, labels: list[str]) -> DataFrame:
    """Add the likeliest genre and the model's confidence in it."""
    names = F.array(*[F.lit(label) for label in labels])
    return rows.withColumn("_best", likeliest("words", weights)).withColumns({
        "genre_name": F.element_at(names, F.col("_best.label") + 1),
        "confidence": F.round("_best.probability", 3),
    }).drop("_best", "words")


def _hit() -> Column:
    return F.array_contains("genres", F.col("genre_name")).cast("double")


def fit_genre_model(shows: DataFrame, labels: list[str]) -> GenreModel | None:
    """Learn from ``shows`` (show_id, name, overview, genres); None if no show has a genre of ``labels``.

    Of the penalties whose hits on the shows kept back lie within one standard error of the
    best, the strongest is chosen, so words count only where they help.
    """
    names = F.array(*[F.lit(label) for label in labels])
    known = _with_words(shows.filter(F.arrays_overlap("genres", names))).select(
        "words", "genres", (F.pmod(F.xxhash64("show_id"), F.lit(10)) == 0).alias("_kept_back")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        rows = {r["_kept_back"]: r["count"] for r in known.groupBy("_kept_back").count().collect()}
        if not rows:
            return None
        # Too few shows for two parts: all of them serve as both.
        fitted, checked = (known.filter("NOT _kept_back"), known.filter("_kept_back")) if len(rows) == 2 else (known, known)
        examples = fitted.select("words", F.transform(
            F.array_intersect("genres", names), lambda g: (F.array_position(names, g) - 1).cast("int")).alias("labels"))
        models = fit_word_models(examples, WORD_SLOTS + 1, len(labels), PENALTIES)
        hits = [_named(checked, m, labels).agg(F.avg(_hit())).first()[0] for m in models]
        best = max(hits)
        error = (best * (1 - best) / rows.get(True, sum(rows.values()))) ** 0.5
        weights = next(m for m, share in zip(models, hits) if share >= best - error)
        # At most a thousand distinct confidences, however many shows there are.
        curve = _named(checked, weights, labels).groupBy("confidence").agg(
            F.avg(_hit()).alias("hits"), F.count(F.lit(1)).cast("double").alias("shows"))
        calibration = IsotonicRegression(featuresCol="confidence", labelCol="hits", weightCol="shows",
                                         predictionCol="score").fit(curve)
    finally:
        known.unpersist()
    return GenreModel(labels, weights, calibration)


def save_genre_model(spark: SparkSession, model: GenreModel, output: str, replace: bool = False) -> None:
    writer = model.calibration.write().overwrite() if replace else model.calibration.write()
    writer.save(f"{output.rstrip('/')}/calibration")
    labels = spark.createDataFrame([(i, *row) for i, row in enumerate(zip(model.labels, model.weights.tolist()))],
                                   "position int, genre_name string, weights array<double>")
    write_parquet(labels, f"{output.rstrip('/')}/genre_labels", replace)


def saved_genre_model(spark: SparkSession, output: str) -> GenreModel:
    """A fitted model, read back to name genres of new shows without fitting again."""
    out = output.rstrip("/")
    labels = spark.read.parquet(f"{out}/genre_labels").orderBy("position").collect()
    return GenreModel([r["genre_name"] for r in labels], np.array([r["weights"] for r in labels]),
                      IsotonicRegressionModel.load(f"{out}/calibration"))


def suggest_genres(shows: DataFrame, model: GenreModel) -> DataFrame:
    """Add genre_name, the likeliest genre, and score, the estimated probability that the show has it."""
    named = _named(_with_words(shows), model.weights, model.labels)
    return model.calibration.transform(named).drop("confidence")


def run_suggest_genres(spark: SparkSession, source: str, output: str, replace: bool = False) -> DataFrame:
    """Learn, save the model under ``output``, and suggest a genre for every show without one.

    Shows with genres whose id is divisible by 10 are held out: they get suggestions too, and
    ``held_out_report`` says how many of these they have.  With nothing to learn from, there are
    no suggestions and no model is saved.
    """
    out = output.rstrip("/")
    shows = materialize(shows_with_genres(spark, source).withColumn(
        "held_out", (F.size("genres") > 0) & (F.col("show_id") % 10 == 0)), "shows_with_genres")
    labels = build_clean_catalog(load_catalog(spark, source)).genre_labels()
    model = fit_genre_model(shows.filter("NOT held_out"), labels)
    if model is None:
        return spark.createDataFrame([], "show_id bigint, genre_name string, score double, held_out boolean")
    save_genre_model(spark, model, out, replace)
    suggested = suggest_genres(shows.filter((F.size("genres") == 0) | F.col("held_out")), model)
    write_parquet(suggested.select("show_id", "genre_name", "score", "held_out", _hit().alias("hit")),
                  f"{out}/suggested_genres", replace)
    suggested = spark.read.parquet(f"{out}/suggested_genres")
    write_parquet(suggested.filter("held_out").agg(F.count(F.lit(1)).alias("shows"), F.avg("hit").alias("hit_share"),
                                                   F.avg("score").alias("mean_score")), f"{out}/held_out_report", replace)
    return suggested.drop("hit")


def suggest_missing_genres_query(spark: SparkSession, path: str) -> DataFrame:
    return run_suggest_genres(spark, path, work_dir(spark, "genre_suggestions"))
