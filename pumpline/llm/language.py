"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length; the strongest response of each
filter in a window feeds a softmax over the languages. Every byte goes through a table lookup, so
a filter of width w is w lookups and a sum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_batches, sample_by_class
from .text import LETTER, utf8

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 16
#: Windows that go through the network at once.
GROUP = 1024
#: What the network sees: lower-cased letters; all other bytes look like blanks.
_SEEN = np.where(LETTER, np.arange(256), 32).astype(np.uint8)


class TextWindows:
    """Windows that cover every whole text of a column; ``row`` holds the text of each.

    The last window of a text ends with it; a text shorter than a window is filled up with blanks.
    Indexing cuts the asked windows out, so that a very long text never has all of them in memory."""

    def __init__(self, column: pa.Array):
        data, offsets = utf8(pc.utf8_lower(column))
        self._seen = np.append(_SEEN[data], np.uint8(32))
        sizes = np.diff(offsets)
        counts = -(-sizes // WINDOW)
        self.row = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(self.row)) - np.repeat(np.cumsum(counts) - counts, counts)
        self._start = offsets[self.row] + np.minimum(nth * WINDOW, np.maximum(sizes[self.row] - WINDOW, 0))
        self._end = offsets[self.row + 1]

    def __len__(self) -> int:
        return len(self.row)

    def __getitem__(self, picked: np.ndarray | slice) -> np.ndarray:
        at = self._start[picked][:, None] + np.arange(WINDOW)
        return self._seen[np.where(at < self._end[picked][:, None], at, len(self._seen) - 1)]


@dataclass
class LanguageModel:
    languages: list[str]
    tables: list[np.ndarray]  # for each width: byte position in the filter x byte x filter
    bias: np.ndarray
    weights: np.ndarray  # filters of all widths x languages
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        out = []
        for table in self.tables:
            n = windows.shape[1] - len(table) + 1
            total = table[0][windows[:, :n]]
            for i in range(1, len(table)):
                total += table[i][windows[:, i : i + n]]
            out.append(total)
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([r.max(axis=1) for r in self.responses(windows)], axis=1)
        return _softmax(np.maximum(pooled + self.bias, 0) @ self.weights + self.offset)

    def totals(self, windows: TextWindows, texts: int) -> np.ndarray:
        """The probabilities of each text's windows added up, from GROUP windows at a time."""
        total = np.zeros((texts, len(self.languages)))
        for i in range(0, len(windows), GROUP):
            part = slice(i, i + GROUP)
            np.add.at(total, windows.row[part], self.probabilities(windows[part]))
        return total


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 400, batch: int = 128) -> LanguageModel:
    """Fit the network by Adam; through the pooling, only the strongest positions have a gradient."""
    rng = np.random.default_rng(5)
    model = LanguageModel(
        languages,
        [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(FILTERS * len(WIDTHS), np.float32),
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parts = [*model.tables, model.bias, model.weights, model.offset]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    by_language = [np.flatnonzero(labels == i) for i in range(len(languages))]
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        picked = np.concatenate([rng.choice(rows, -(-batch // len(languages))) for rows in by_language])
        x, y = windows[picked], labels[picked]
        responses = model.responses(x)
        best = [r.argmax(axis=1) for r in responses]
        pooled = np.concatenate([np.take_along_axis(r, b[:, None], 1)[:, 0] for r, b in zip(responses, best, strict=True)], axis=1)
        hidden = np.maximum(pooled + model.bias, 0)
        error = _softmax(hidden @ model.weights + model.offset)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        back = (error @ model.weights.T) * (hidden > 0)
        slopes = [np.zeros_like(t) for t in model.tables]
        for k, (slope, b) in enumerate(zip(slopes, best, strict=True)):
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            for i in range(len(slope)):
                np.add.at(slope[i], (np.take_along_axis(x, b + i, 1), np.arange(FILTERS)), part)
        slopes += [back.sum(axis=0), hidden.T @ error + 1e-4 * model.weights, error.sum(axis=0)]
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, m, v in zip(parts, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def learn_language(labelled: DataFrame, per_language: int = 1500, windows: int = 4) -> LanguageModel | None:
    """Train on rows with ``text`` and ``lang``; None if no row has both.

    The network is fitted on about ``per_language`` texts of each language, drawn by a hash, and on
    ``windows`` windows spread evenly over each."""
    rows = labelled.where("lang is not null and text is not null").select("text", F.col("lang").cast("string").alias("lang"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen = TextWindows(batch.column("text"))
        row = seen.row
        first = np.searchsorted(row, np.arange(len(batch)))
        n = np.diff(np.append(first, len(row)))
        full = np.flatnonzero(n)
        picked = np.unique((first[full][:, None] + np.arange(windows) * n[full][:, None] // windows).ravel())
        langs = batch.column("lang").take(pa.array(row[picked]))
        return pa.record_batch([langs, pa.array([w.tobytes() for w in seen[picked]], pa.binary())], names=["lang", "window"])

    drawn = map_batches(sample_by_class(rows, "lang", F.col("text"), per_language), cut, "lang string, window binary", "text").toArrow()
    languages = sorted(set(drawn["lang"].to_pylist()))
    if not languages:
        return None
    order = np.argsort(np.array(drawn["window"].to_pylist(), dtype=object), kind="stable")
    seen = np.frombuffer(b"".join(drawn["window"].to_pylist()), np.uint8).reshape(-1, WINDOW)[order]
    labels = np.searchsorted(languages, drawn["lang"].to_pylist())[order]
    return train(seen, labels, languages)


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of each whole text: ``doc_id, lang_pred, score``.

    All windows of a text count alike; ``score`` is the mean probability of the predicted language.
    A text that is null or has no letter is ``und`` with score 0, as is every text without a model."""
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages, score = np.full(len(batch), "und", object), np.zeros(len(batch))
        seen = TextWindows(batch.column("text"))
        if model and len(seen):
            total = model.totals(seen, len(batch))
            known = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            languages[known] = np.array(model.languages, object)[total[known].argmax(axis=1)]
            score[known] = np.clip(total[known].max(axis=1) / np.bincount(seen.row, minlength=len(batch))[known], 0, 1)
        return pa.record_batch([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", has_letter)
    return map_batches(rows, predict, "doc_id long, lang_pred string, score double", "text", 1 << 18)
