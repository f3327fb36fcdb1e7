from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name)
        kept.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
        if name == "near_duplicates":
            assert docs.select("doc_id").distinct().count() > 0.5 * kept[0]
            assert docs.where("text IS NOT NULL").groupBy("text").agg(F.countDistinct("doc_id").alias("n")).where(
                "n > 1 AND text RLIKE '\\\\S'").count() == 0
    assert kept[0] > kept[1] > kept[2] >= kept[3] and kept[4] != kept[3] and kept[5] > 0


def test_first_of_near_duplicates_stays(spark, data_root):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(5, f"{text} end", "en", "a", 1), (3, text, "en", "a", 1), (4, None, None, None, None), (9, "other", "en", "a", 1)]
    docs = spark.createDataFrame(rows, spark.read.parquet(f"{data_root}/odd/documents.parquet").schema)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, f"{data_root}/odd").collect()
    assert sorted(r.doc_id for r in left) == [3, 4, 9]


def test_documents_without_an_id_stay(spark, data_root):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(None, text, "en", "a", 1), (9, text, "en", "a", 1), (5, text, "en", "a", 1), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, spark.read.parquet(f"{data_root}/odd/documents.parquet").schema)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, f"{data_root}/odd").collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 0, 5]


def test_run_ends_with_whole_windows(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    sizes = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert sizes.where("n != 2048").count() <= 1


def test_empty_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_root}/sf0.001").count() == 0
