"""All stages in order over a small table, and the folds and digests of the jobs."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pumpline.llm import queries


def test_every_stage_works_on_what_the_one_before_kept(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels, n = spark.read.parquet(f"{folder}/labels.parquet"), docs.count()
    columns, texts, sizes = docs.columns, [], []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), f"test/{name.replace(' ', '-')}")
        sizes.append(docs.count())
        if name != "encoding":
            assert docs.columns == columns
            texts.append({r.doc_id: r.text for r in docs.collect()})
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    assert toxic and len(toxic & {*texts[0]}) < 0.3 * len(toxic) and len(texts[0]) > 0.8 * n
    assert {*texts[1]} <= {*texts[0]} and len({*texts[1].values()}) == len(texts[1])
    assert {*texts[2]} == {*texts[1]} and {*texts[3]} <= {*texts[2]}
    assert all(texts[3][i] == texts[2][i] for i in texts[3]) and sizes[4] == sizes[3]


def test_secrets_go_from_documents_without_other_columns(spark, data_root):
    # The key is made up for the test.
    docs = spark.createDataFrame([(1, "api_key = 'Zq8xR2mN7vLp4sTdW9yKbH3c'"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.redact_secrets(spark, docs, f"{data_root}/sf0.001").collect()}
    assert "Zq8x" not in found[1] and found[2] is None


@pytest.mark.parametrize("job", [queries.languages, queries.toxicity_scores, queries.graded_quality])
def test_a_quarter_is_held_out(spark, data_root, job):
    found = job(spark, f"{data_root}/sf0.001")
    expected = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    assert found.count() == 200 and found.where(F.col("held_out") != expected).count() == 0


def test_labels_of_held_out_rows_are_not_learned(spark, data_root):
    """Turning those labels around changes no model."""
    folder = f"{data_root}/sf0.001"
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    turned = labels.withColumn("toxic", F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    a, b = (sorted(map(tuple, queries._labelled(documents, x.select("doc_id", F.col("toxic").alias("label")), 5000).collect())) for x in (labels, turned))
    assert a == b
