"""Encoded texts beside the ids that the vocabulary's own tokenizer gives."""

import os

import pytest
from sentencepiece import SentencePieceProcessor

from pumpline.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_plain_sentences_have_the_tokenizers_ids(spark, model_file):
    texts = ["the cat sat on the table", " two  blanks first", "Water flows through the long pipe.", "x", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.ids for r in pieces.encode(rows, pieces.Pieces.load(model_file)).collect()}
    tokenizer = SentencePieceProcessor(model_file=model_file)
    assert found == {i: None if t is None else tokenizer.encode(t) for i, t in enumerate(texts)}


def test_most_words_of_documents_have_the_tokenizers_ids(spark, data_root, model_file):
    texts = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("text is not null").select("text").toPandas().text
    words = sorted({" " + w for t in texts for w in t.split()})
    tokenizer, vocabulary = SentencePieceProcessor(model_file=model_file), pieces.Pieces.load(model_file)
    same = [ids == tokenizer.encode(w[1:]) for w, ids in zip(words, pieces.encode_sorted(words, vocabulary, vocabulary.trie()), strict=True)]
    assert sum(same) > 0.6 * len(same)
