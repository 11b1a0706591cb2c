"""Graded text quality: one set of hashed-text weights with ordered thresholds between the grades.

The cumulative-link model gives each text a single value; the probability of more than grade k is a
logistic function of that value less the k-th threshold. So all grades share their evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_batches, sample_by_class
from .text import DIGIT, LETTER, SPACE, UPPER, Spans, repeated_words, sums, utf8

#: Hash buckets for runs of four character shapes and for words.
SHAPES, WORDS = 1024, 1024
#: Letters look alike, as do capitals and digits; marks and white space stay apart.
_SHAPE = np.where(DIGIT, 1, np.where(UPPER, 2, np.where(LETTER, 3, np.arange(256)))).astype(np.uint32)
#: So many unseen tokens temper the shares of a short text.
_PRIOR = 50.0


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, Spans]:
    """Byte offsets of the texts, shape bucket of every byte, bucket of every word, and the words."""
    data, offsets = utf8(column)
    shape = np.concatenate([_SHAPE[data], np.full(3, 32, np.uint32)])
    run = np.zeros(len(data), np.uint32)
    for i in range(4):
        run = run * np.uint32(0x01000193) + shape[i : i + len(data)] * np.uint32(0x9E3779B1)
    words = Spans(data, offsets, ~SPACE)
    hashes = words.hash() if len(words) else np.zeros(0, np.uint64)
    return offsets, (run >> np.uint32(22)).astype(np.int64), (hashes >> np.uint64(54)).astype(np.int64), words


def _repeats(words: Spans) -> np.ndarray:
    return sums(repeated_words(words, words.hash()), words.first) if len(words) else np.zeros(len(words.first) - 1)


def features(column: pa.Array) -> np.ndarray:
    """Tempered shares of the shape and word buckets, and of repeated words, for each whole text."""
    offsets, shape, word, words = _tokens(column)
    n = len(column)
    text = np.repeat(np.arange(n), np.diff(offsets))
    shapes = np.bincount(text * SHAPES + shape, minlength=n * SHAPES).reshape(n, SHAPES) / (np.diff(offsets)[:, None] + 6 * _PRIOR)
    counts = np.diff(words.first)[:, None] + _PRIOR
    hashed = np.bincount(words.text * WORDS + word, minlength=n * WORDS).reshape(n, WORDS) / counts
    return np.hstack([shapes, hashed, _repeats(words)[:, None] / counts]).astype(np.float32)


@dataclass
class GradeModel:
    weights: np.ndarray
    offset: float
    thresholds: np.ndarray

    def values(self, column: pa.Array) -> np.ndarray:
        """The shared value of each text, without building its feature row."""
        offsets, shape, word, words = _tokens(column)
        counts = np.diff(words.first) + _PRIOR
        total = sums(self.weights[shape], offsets) / (np.diff(offsets) + 6 * _PRIOR)
        return total + (sums(self.weights[SHAPES + word], words.first) + self.weights[-1] * _repeats(words)) / counts + self.offset

    def tails(self, values: np.ndarray) -> np.ndarray:
        """The probability of more than grade k, for each text and k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - values[:, None], -500, 500)))


def fit_grades(x: np.ndarray, grades: np.ndarray, weight: np.ndarray, top: int, steps: int = 150, decay: float = 1e-3) -> GradeModel:
    """Maximise the weighted likelihood of the grades by Adam; the gaps between thresholds stay positive."""
    part = weight / weight.sum()
    mean = part @ x
    spread = np.sqrt(np.maximum(part @ np.square(x) - mean**2, 0)) + 1e-4
    z = ((x - mean) / spread).astype(np.float32)
    w = np.zeros(z.shape[1])
    share = np.array([(part[grades > k].sum() * len(grades) + 0.5) / (len(grades) + 1) for k in range(top)])
    first = -np.log(share / (1 - share))
    raw = np.concatenate([first[:1], np.log(np.maximum(np.diff(first), 1e-3))])
    m, v = np.zeros(len(w) + top), np.zeros(len(w) + top)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))
        tail = 1 / (1 + np.exp(np.clip(thresholds - (z @ w.astype(np.float32)).astype(float)[:, None], -30, 30)))
        edge = np.hstack([np.ones((len(z), 1)), tail, np.zeros((len(z), 1))])
        slope = edge * (1 - edge)
        p = np.maximum(edge[rows, grades] - edge[rows, grades + 1], 1e-12)
        upper, lower = part * slope[rows, grades] / p, part * slope[rows, grades + 1] / p  # of the thresholds below and above the grade
        by_threshold = np.array([lower[grades == k].sum() - upper[grades == k + 1].sum() for k in range(top)])
        by_raw = np.cumsum(by_threshold[::-1])[::-1] * np.concatenate([[1.0], np.exp(raw[1:])])
        g = np.concatenate([(upper - lower).astype(np.float32) @ z - decay * w, by_raw])
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, raw = w + move[: len(w)], raw + move[len(w) :]
    thresholds = np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))
    return GradeModel(w / spread, -float(mean @ (w / spread)), thresholds)


def learn_grades(labelled: DataFrame, per_grade: int = 1500) -> GradeModel:
    """Train on rows with ``text`` and ``grade`` (0, 1, ... in rising quality), and ``weight`` if they
    are a sample.

    The model is fitted on about ``per_grade`` texts of each grade, drawn by a hash, and weighs them by
    the true size of their grade, so a probability means the same at every size. With less than two grades, every text gets an even chance."""

    def see(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = [row.tobytes() for row in features(batch.column("text"))]
        return pa.record_batch([batch.column("grade"), batch.column("weight"), pa.array(x, pa.binary())], names=["grade", "weight", "x"])

    weights = [c for c in labelled.columns if c == "weight"]
    rows = labelled.where("grade >= 0").select("text", F.col("grade").cast("int").alias("grade"), *weights)
    seen = map_batches(sample_by_class(rows, "grade", F.col("text"), per_grade), see, "grade int, weight double, x binary", "text", 1 << 18).toPandas()
    seen = seen.sort_values(["grade", "x"])
    grades = seen["grade"].to_numpy(np.int64)
    if len(set(grades)) < 2:
        return GradeModel(np.zeros(SHAPES + WORDS + 1), 0.0, np.zeros(1))
    x = np.frombuffer(b"".join(seen["x"]), np.float32).reshape(len(grades), -1)
    return fit_grades(x, grades, seen["weight"].to_numpy(), int(grades.max()))


def grade_texts(documents: DataFrame, model: GradeModel, grade: int = 1, least: float = 0.5) -> DataFrame:
    """The quality of each whole text: ``doc_id, expected_grade, tail`` and ``kept``.

    ``tail`` is the probability of ``grade`` or better; texts with at least ``least`` are kept. A
    null text is graded as an empty one."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        tails = model.tails(model.values(batch.column("text")))
        tail = tails[:, min(grade, tails.shape[1]) - 1]
        columns = [batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tail), pa.array(tail >= least)]
        return pa.record_batch(columns, names=["doc_id", "expected_grade", "tail", "kept"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(rows, score, "doc_id long, expected_grade double, tail double, kept boolean", "text")
