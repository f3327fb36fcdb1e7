"""Mixing sources to target weights by capped water-filling and seeded repetition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import materialize
from marquee.sources.tables import parquet_scan, table_path

BUCKETS = 1 << 16  # steps in which a fraction of a source is drawn


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(weights: Mapping[str | None, float] | Sequence[float], source: Column, place: Column) -> Column:
    if isinstance(weights, Mapping):
        out = F.lit(0.0)
        for name, weight in weights.items():
            out = F.when(source.eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(out)
        return out
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))


def water_filling(sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float], share: float,
                  max_epochs: int) -> DataFrame:
    """Add each source's ``target`` to the rows (source, source_size), one per source.

    Sources fill at a common level times their weight.  In order of the level at which they
    reach their cap, a source is clamped if its cap lies below the level of all that follow.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sources.withColumn("w", _weight(weights, F.col("source"), F.row_number().over(order) - 1))
    rows = rows.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    everything = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    rising = Window.orderBy(F.when(F.col("w") > 0, F.col("cap") / F.col("w")).asc_nulls_last(),
                            F.col("source").asc_nulls_last())
    clamped = F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("w").over(rising.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", F.when(F.col("w") > 0, (everything - clamped) / open_weight))
    # Once a source stays below its cap, all later ones share its level.
    below = F.first(F.when(F.col("level") * F.col("w") < F.col("cap"), F.col("level")), ignorenulls=True).over(
        rising.rowsBetween(Window.unboundedPreceding, 0))
    target = F.when(F.col("w") > 0, F.coalesce(below * F.col("w"), F.col("cap"))).otherwise(F.lit(0.0))
    return rows.select("source", "source_size", F.least(target, F.col("cap")).alias("target"))


def _bucket(seed: int, doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(BUCKETS))


def _drawn(steps: Column, part: Column) -> Column:
    """Take (bucket, size) steps in order while words are missing, leaving out each that does not fit.

    Steps of over a twentieth of the words come first, so that the small ones can make up for
    them.  Gives the words still missing, and the buckets at which taking starts and stops in turn.
    """
    def start(missing: Column) -> Column:
        return F.struct(missing.alias("missing"), F.array().cast("array<bigint>").alias("buckets"))

    def after(state: Column, s: Column, fits: Column, noted: Column) -> Column:
        return F.struct(
            F.when(fits, state["missing"] - s["size"]).otherwise(state["missing"]).alias("missing"),
            F.when(noted, F.array_append(state["buckets"], s["bucket"])).otherwise(state["buckets"]).alias("buckets"))

    def large(s: Column) -> Column:
        return s["size"] > part / 20

    def take_large(state: Column, s: Column) -> Column:
        fits = s["size"] <= state["missing"]
        return after(state, s, fits, fits)

    def take_small(first: Column, state: Column, s: Column) -> Column:
        taking = F.size(state["buckets"]) % 2 == 1
        fits = ~large(s) & (s["size"] <= state["missing"])
        takes = F.when(large(s), F.array_contains(first["buckets"], s["bucket"])).when(
            s["size"] == 0, taking).otherwise(fits)
        return after(state, s, fits, takes != taking)

    first = F.aggregate(F.filter(steps, large), start(part), take_large)
    # Computed once, as the element of an array, for all steps that follow.
    return F.element_at(F.transform(F.array(first), lambda f: F.aggregate(
        steps, start(f["missing"]), lambda state, s: take_small(f, state, s))), 1)


def _taken(seed: int, doc_id: Column) -> Column:
    """Whether a document's bucket lies where its source's steps are taken."""
    return F.size(F.filter("buckets", lambda turn: turn <= _bucket(seed, doc_id))) % 2 == 1


def _plan(sizes: DataFrame, weights, share: float, max_epochs: int, seed: int) -> DataFrame:
    """One row per source: its target, whole repetitions, and which documents come once more.

    The fraction is drawn in steps of the seeded hash, of which a source has at most ``BUCKETS``;
    what is then missing is made up by the one document whose size comes closest to it.
    """
    steps = sizes.groupBy("source", _bucket(seed, F.col("id")).alias("bucket")).agg(F.sum("size").alias("size"))
    steps = materialize(steps, "mixture_steps")
    sources = steps.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.array_sort(F.collect_list(F.struct("bucket", "size"))).alias("steps"))
    sources = materialize(sources, "mixture_sources")
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    targets = water_filling(sources.select("source", "source_size"), weights, share, max_epochs).withColumn(
        "whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    part = F.col("target") - F.col("whole") * F.col("s.source_size")
    drawn = targets.alias("s").join(sources.alias("t"), same).select("s.*", _drawn(F.col("steps"), part).alias("drawn"))
    drawn = materialize(drawn.select("source", "source_size", "target", "whole", "drawn.*"), "mixture_draw")
    off = F.abs(F.col("size") - F.col("missing"))
    last = sizes.alias("t").join(drawn.alias("s"), same).where((off < F.col("missing")) & ~_taken(seed, F.col("id")))
    last = last.groupBy("s.source").agg(F.min(F.struct(off.alias("off"), "id")).alias("last"))
    return materialize(drawn.alias("s").join(last.alias("t"), same, "left").select("s.*", F.col("last.id").alias("last")),
                       "mixture_plan")


def _copies(seed: int, doc_id: Column) -> Column:
    once_more = _taken(seed, doc_id) | F.coalesce(doc_id == F.col("last"), F.lit(False))
    return (F.col("whole") + once_more.cast("long")).cast("long")


def mixture(docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float], share: float = 1.0,
            max_epochs: int = 3, seed: int = 42, id_col: str = "doc_id", source_col: str = "source",
            text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Plan how often each document enters a mixture of ``share`` times all words.

    ``weights`` are given by source (others get none), or dealt out in turn to the sources in
    code point order, null last.  A source stops at ``max_epochs`` times its words; the excess
    goes to the others by weight.  Returns the plan (``id_col``, ``size`` in words,
    ``source_size``, ``target``, ``copies``) and the repeated documents with the columns of
    ``docs``.  Null and empty texts have size 0 and count as any other document; rows that
    repeat an id are drawn together; no rows give no rows.  The same seed draws the same
    documents, however the rows are partitioned.  Rows without an id are drawn together as well.
    """
    sizes = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")), "sizes")
    plan = _plan(sizes, weights, share, max_epochs, seed)
    sized = sizes.alias("t").join(plan.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select(
        F.col("t.id").alias(id_col), "size", "source_size", "target", _copies(seed, F.col("t.id")).alias("copies"))
    rows = docs.select(F.struct("*").alias("row"))
    repeated = rows.join(plan, F.col(f"row.{source_col}").eqNullSafe(F.col("source"))).select(
        "row", _copies(seed, F.col(f"row.{id_col}")).alias("copies")).where("copies > 0")
    repeated = repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
    return sized, repeated


def mixed_sources_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture of all documents takes from each, with sources weighed 5, 2, 1 in turn."""
    plan, _ = mixture(parquet_scan(spark, table_path(folder, "documents")), weights=(5, 2, 1))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
