"""Which genres, countries, languages and networks go together in the catalog."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.cleaning import load_clean_catalog
from marquee.plans.international import international_catalog
from marquee.session import materialize


def association_rules(baskets: DataFrame, support_percent: int = 1, confidence: float = 0.5) -> DataFrame:
    """Rules "baskets with all of ``antecedent`` also hold ``consequent``" over a column ``items`` of distinct labels.

    Both limits are included.  Patterns are counted by parallel FP-growth, so only frequent labels
    pass through the driver.  Baskets without items count among all baskets.
    """
    n = baskets.count()
    if not n:
        return baskets.sparkSession.createDataFrame(
            [], "antecedent array<string>, consequent string, shows long, confidence double, lift double")
    # Half a basket less, so that rounding cannot raise the least count.
    least = max(-(-support_percent * n // 100), 1)
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n, minConfidence=confidence * (1 - 1e-9)).fit(baskets)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * n).cast("long").alias("shows"), "confidence", "lift")


def show_baskets(spark: SparkSession, path: str) -> DataFrame:
    """One row per catalog show with its distinct labels, each after its kind, as in ``genre:Drama``."""
    catalog = load_clean_catalog(spark, path)
    shows = international_catalog(spark, path).select("show_id", "countries", "languages").groupBy("show_id").agg(
        F.first("countries").alias("countries"), F.first("languages").alias("languages"))
    links = [links.filter(F.col(name).isNotNull()).select("show_id", F.concat(F.lit(kind), name).alias("item")) for links, name, kind in (
        (catalog.genre_links, "genre_name", "genre:"), (catalog.network_links, "network_name", "network:"))]
    linked = links[0].unionByName(links[1]).groupBy("show_id").agg(F.collect_set("item").alias("_linked"))

    def marked(column: str, kind: str):
        return F.transform(column, lambda label: F.concat(F.lit(kind), label))

    items = F.concat(F.coalesce("_linked", F.array().cast("array<string>")), marked("countries", "country:"),
                     marked("languages", "language:"))
    return shows.join(linked, "show_id", "left").select("show_id", items.alias("items"))


# Queries over a catalog folder -------------------------------------------------


def association_rules_query(spark: SparkSession, path: str) -> DataFrame:
    """Rules that hold for 1 % of all shows or more and for half of those with the antecedent."""
    return association_rules(materialize(show_baskets(spark, path), "show_baskets"))
