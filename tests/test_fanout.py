"""A key that holds most rows of every table is spread over tasks, and loses none of them."""

from pyspark.sql import functions as F

from marquee.operators.fanout import join_all


def test_hot_key_is_spread_and_complete(spark):
    shows = spark.range(50).select(F.col("id").alias("k"), F.concat(F.lit("show "), "id").alias("name"))
    # Made up for the test: key 7 has 60,000 different votes, 30 labels and one network 25,000 times over.
    few = spark.range(40).select(F.col("id").alias("k"), F.lit(-1.0).alias("vote"))
    votes = few.unionByName(spark.range(60_000).select(F.lit(7).cast("long").alias("k"),
                                                       F.col("id").cast("double").alias("vote")))
    labels = spark.range(30).select(F.lit(7).cast("long").alias("k"), F.col("id").cast("string").alias("label"))
    joined = join_all(shows, [votes, labels], "k", shows.select("k")).withColumn("task", F.spark_partition_id())
    per_task = joined.filter("k = 7").groupBy("task").agg(F.count(F.lit(1)).alias("n")).collect()
    total = 60_001 * 30
    assert sum(r.n for r in per_task) == total
    assert max(r.n for r in per_task) < total / 2
    assert joined.filter("k <> 7").count() == 49 and joined.filter("k >= 40 AND vote IS NULL").count() == 10
    assert joined.filter("k = 7").distinct().count() == total

    same = spark.range(25_000).select(F.lit(7).cast("long").alias("k"), F.lit("N").alias("network"))
    joined = join_all(shows, [same], "k", shows.select("k")).withColumn("task", F.spark_partition_id())
    per_task = joined.filter("k = 7").groupBy("task").agg(F.count(F.lit(1)).alias("n")).collect()
    assert sum(r.n for r in per_task) == 25_000 and len(per_task) > 1
