"""Each corpus operator over the tables of a folder: functions of (session, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    binary_codes,
    language,
    mixing,
    near_copies,
    pieces,
    quality_grades,
    quality_rules,
    repeated_passages,
    secret_scan,
    token_alignment,
    toxicity,
    vector_codes,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Whether a row is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def _with_fold(rows: DataFrame) -> DataFrame:
    first, *rest = rows.columns
    return rows.select(first, held_out().alias("held_out"), *rest)


def _labelled(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Texts of labelled rows outside the held-out quarter, about ``most`` of each label.

    Only ids and labels of the sample are sent to the tasks, at most ten times ``most`` rows."""
    drawn = labels.where(~held_out()).where("label is not null").dropDuplicates(["doc_id"])
    drawn = F.broadcast(toxicity.sample_by_class(drawn, "label", F.col("doc_id"), most).limit(10 * most))
    return documents.select("doc_id", "text").join(drawn, "doc_id")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return binary_codes.near_vectors(_table(spark, folder, "embeddings"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    documents = _table(spark, folder, "documents")
    model = language.learn_language(documents.where(~held_out()))
    return _with_fold(language.identify(documents, model))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    rows = _labelled(documents, labels.select("doc_id", F.col("toxic").alias("label")), 5000)
    return toxicity.learn_toxicity(rows.withColumnRenamed("label", "toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    documents = _table(spark, folder, "documents")
    return _with_fold(toxicity.score_toxicity(documents, toxicity_model(documents, _table(spark, folder, "labels"))))


def encoded_texts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """The SentencePiece model defaults to the one in the folder that TOKENIZER_DIR names."""
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(_table(spark, folder, "documents"), pieces.Pieces.load(file))


def voted_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality_rules.quality_votes(_table(spark, folder, "documents"))


def near_texts(spark: SparkSession, folder: str) -> DataFrame:
    return near_copies.near_copies(_table(spark, folder, "documents"), width=3, percent=85)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    return secret_scan.scan_secrets(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mix_sizes(_table(spark, folder, "documents"))


def graded_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Grades from the labels: 0 for poor texts, 1 for good but toxic ones, 2 for good ones."""
    documents = _table(spark, folder, "documents")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 2 - F.coalesce("toxic", F.lit(0)))
    rows = _labelled(documents, _table(spark, folder, "labels").select("doc_id", grade.cast("int").alias("label")), 1500)
    return _with_fold(quality_grades.grade_texts(documents, quality_grades.learn_grades(rows.withColumnRenamed("label", "grade"))))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """One code of 16 bytes for each embedding."""
    return vector_codes.compress(_table(spark, folder, "embeddings"))


def token_alignment_statistics(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary match those of a SentencePiece model in each text.

    The folder of both tokenizer files defaults to the one that TOKENIZER_DIR names."""
    files = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    a = token_alignment.ByteTokenizer.load(os.path.join(files, "byte_bpe_50k.json"))
    b = token_alignment.PieceTokenizer.load(os.path.join(files, "piece_bpe_32k.model"))
    return token_alignment.alignment_statistics(_table(spark, folder, "documents"), a, b)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each text repeat an earlier passage, with a checksum of the words that stay."""
    kept = repeated_passages.drop_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
