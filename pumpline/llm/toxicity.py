"""Toxicity of texts: boosted trees over a few dense features, with calibrated probabilities.

The lexicon is learned from labelled texts: words and word beginnings that toxic texts have far more
often than others. Beginnings catch inflected and compound insults of any language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_batches, sample_by_class, stored
from .text import DIGIT, LETTER, SPACE, UPPER, Spans, mix, sums, utf8

#: Bytes of the word beginnings that count as terms; 0 stands for the whole word.
BEGINNINGS = (0, 4, 5, 6, 7, 8)
FOLDS = 4
#: Second-person pronouns of English, German, French, Spanish, Italian and Portuguese.
SECOND_PERSON = (
    "you your yours yourself yourselves du dich dir dein deine deinen ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tuyo usted ustedes vosotros voi vostro você vocês seu sua"
).split()
FEATURES = 14


def _hashes(words: list[str]) -> np.ndarray:
    data, offsets = utf8(pa.array(words))
    return np.sort(Spans(data, offsets, np.ones(256, bool)).hash())


def _lower_words(column: pa.Array) -> Spans:
    return Spans(*utf8(pc.utf8_lower(column)), LETTER)


def _terms(words: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The words that have a beginning of ``size`` bytes, and the hashes of these terms."""
    if not size:
        return np.arange(len(words)), words.hash() ^ np.uint64(1)
    long = np.flatnonzero(words.end - words.start >= size)
    return long, words.hash(words.start[long], words.start[long] + size)


@dataclass
class Lexicon:
    """Terms as sorted hashes, with the share of toxic texts that have each and its log odds."""

    terms: np.ndarray
    share: np.ndarray
    odds: np.ndarray

    def __post_init__(self) -> None:
        order = np.argsort(self.terms)
        self.terms, self.share, self.odds = self.terms[order], self.share[order], self.odds[order]
        self.rough = np.zeros(1 << 16, bool)
        self.rough[(self.terms >> np.uint64(48)).astype(np.int64)] = True

    def look_up(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """The largest share and log odds among each word's terms."""
        share, odds = np.zeros(len(words)), np.zeros(len(words))
        for size in BEGINNINGS if len(self.terms) and len(words) else ():
            word, term = _terms(words, size)
            near = self.rough[(term >> np.uint64(48)).astype(np.int64)]
            word, term = word[near], term[near]
            at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
            hit = self.terms[at] == term
            word, at = word[hit], at[hit]
            share[word] = np.maximum(share[word], self.share[at])
            odds[word] = np.maximum(odds[word], self.odds[at])
        return share, odds


_YOU = _hashes(SECOND_PERSON)


def features(column: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row of dense features for each whole text; an empty text has zeros."""
    words = _lower_words(column)
    first, n = words.first, np.maximum(np.diff(words.first), 1)
    share, odds = lexicon.look_up(words)
    hit = share > 0
    hashes = words.hash() if len(words) else np.zeros(0, np.uint64)
    you = _YOU[np.minimum(np.searchsorted(_YOU, hashes), len(_YOU) - 1)] == hashes
    near = np.zeros(len(words), bool)  # a lexicon word within three words of a second person
    for d in range(1, 4):
        same = words.text[d:] == words.text[:-d]
        near[d:] |= same & you[:-d]
        near[:-d] |= same & you[d:]
    data, offsets = utf8(column)
    size = np.maximum(np.diff(offsets), 1)
    letters = np.maximum(sums(LETTER[data], offsets), 1)
    mark = ~LETTER & ~DIGIT & ~SPACE
    inner = np.zeros(len(data), bool)  # a digit or mark between two letters, as in st*pid
    inner[1:-1] = (~LETTER & ~SPACE)[data[1:-1]] & LETTER[data[:-2]] & LETTER[data[2:]]
    top = np.zeros((2, len(column)))
    full = np.flatnonzero(np.diff(first))
    if len(full):
        top[0, full], top[1, full] = np.maximum.reduceat(share, first[:-1][full]), np.maximum.reduceat(odds, first[:-1][full])
    common = share >= 0.02
    return np.stack(
        [
            sums(hit, first), sums(hit, first) / n, sums(common, first), sums(common, first) / n, sums(share, first), top[0], top[1],
            sums(you, first) / n, sums(hit & near, first) / n, sums(UPPER[data], offsets) / letters, sums(mark[data], offsets) / size,
            sums(data == 33, offsets) / size, sums(inner, offsets) / n, np.log1p(np.diff(first)),
        ],
        axis=1,
    ).astype(np.float64)


@dataclass
class Trees:
    """Boosted regression trees of depth three on the log odds; nodes in heap order."""

    start: float
    split: np.ndarray  # tree x node: feature
    above: np.ndarray  # tree x node: go right if the feature is larger
    leaf: np.ndarray  # tree x leaf

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for split, above, leaf in zip(self.split, self.above, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(3):
                node = 2 * node + 1 + (x[rows, split[node]] > above[node])
            total += leaf[node - 7]
        return total


def boost(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = 80, rate: float = 0.15, bins: int = 64) -> Trees:
    """Fit trees to the weighted log loss by second-order steps on binned features."""
    start = float(np.log(((weight * y).sum() + 0.5) / ((weight * (1 - y)).sum() + 0.5)))
    split, above, leaf = np.zeros((trees, 7), np.int64), np.full((trees, 7), np.inf), np.zeros((trees, 8))
    if not trees or not len(y):
        return Trees(start, split, above, leaf)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1], method="lower")) for c in x.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)], axis=1)  # bin > i: value > edge i
    margin = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = weight * (y - p), weight * p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for k in range(7):
            own = np.flatnonzero(node == k)
            best = 1e-6
            whole = g[own].sum() ** 2 / (h[own].sum() + 1)
            for f, edge in enumerate(edges):
                b = binned[own, f]
                left_g, left_h = (np.cumsum(np.bincount(b, v[own], len(edge) + 1))[:-1] for v in (g, h))
                right_g, right_h = g[own].sum() - left_g, h[own].sum() - left_h
                gain = np.where((left_h > 0.5) & (right_h > 0.5), left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - whole, 0)
                if len(gain) and gain.max() > best:
                    best, split[t, k], above[t, k] = gain.max(), f, edge[gain.argmax()]
            node[own] = 2 * k + 1 + (x[own, split[t, k]] > above[t, k])
        total_g, total_h = (np.bincount(node - 7, v, 8) for v in (g, h))
        leaf[t] = rate * total_g / (total_h + 1)
        margin += leaf[t][node - 7]
    return Trees(start, split, above, leaf)


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve nearest to y over x: pool neighbours while they are out of order."""
    weight = np.ones(len(x)) if weight is None else weight
    order = np.argsort(x, kind="stable")
    pools: list[list[float]] = []  # weighted sum of y, weight, weighted sum of x
    for a, b, w in zip(x[order], y[order], weight[order], strict=True):
        pools.append([w * b, w, w * a])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], last, strict=True)]
    table = np.array(pools)
    return table[:, 2] / table[:, 1], table[:, 0] / table[:, 1]


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: Trees
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, column: pa.Array) -> np.ndarray:
        return np.clip(np.interp(self.trees.margin(features(column, self.lexicon)), *self.curve), 0, 1)


def _lexicon(counts: dict[str, np.ndarray], totals: np.ndarray, without: int | None) -> Lexicon:
    """Terms at least seven times as common in toxic texts, from all folds but one."""
    kept = np.array([f != without for f in range(FOLDS)])
    other, toxic = (np.stack([counts[f"n{f}_{k}"] for f in range(FOLDS)])[kept].sum(axis=0) for k in (0, 1))
    n_other, n_toxic = totals[kept].sum(axis=0)
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((other + 0.5) / (n_other + 1))
    fine = (toxic >= 3) & (odds >= 2)
    return Lexicon(counts["term"].view(np.uint64)[fine], (toxic / max(n_toxic, 1))[fine], odds[fine])


def learn_toxicity(labelled: DataFrame, per_class: int = 5000, terms: int = 5000) -> ToxicityModel:
    """Train on rows with ``text`` and ``toxic`` (0 or 1), and ``weight`` if they are a sample.

    All parts are fitted on about ``per_class`` texts of each label, drawn by a hash, and the
    lexicon holds the ``terms`` most frequent ones at most. The trees see each text through a
    lexicon learned without it, and the calibration sees it through trees learned without it. Both
    weigh the drawn texts by the true size of their label, so a score means the same at every size.
    Without any labelled text, every score is 0.5."""
    fold = F.pmod(F.xxhash64("text", F.lit("fold")), F.lit(FOLDS)).cast("int")
    weights = [c for c in labelled.columns if c == "weight"]
    rows = labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"), *weights).withColumn("fold", fold)
    sample = stored(sample_by_class(rows, "toxic", F.col("text"), per_class), "toxicity-sample")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _lower_words(batch.column("text"))
        cell = batch.column("fold").to_numpy() * 2 + batch.column("toxic").to_numpy()
        found = [(words.text[w], t) for w, t in (_terms(words, size) for size in BEGINNINGS if len(words))]
        text, term = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        _, once = np.unique(mix(term ^ mix(text.astype(np.uint64))), return_index=True)
        pairs, n = np.unique(np.stack([term[once], cell[text[once]].astype(np.uint64)]), axis=1, return_counts=True)
        return pa.record_batch([pa.array(pairs[0].view(np.int64)), pa.array(pairs[1].astype(np.int32)), pa.array(n)], names=["term", "cell", "n"])

    cells = [F.sum(F.when(F.col("cell") == f * 2 + k, F.col("n")).otherwise(0)).alias(f"n{f}_{k}") for f in range(FOLDS) for k in (0, 1)]
    toxic, other = (sum((F.col(f"n{f}_{k}") for f in range(1, FOLDS)), F.col(f"n0_{k}")) for k in (1, 0))
    sizes = {(r["fold"], r["toxic"]): r["count"] for r in sample.groupBy("fold", "toxic").count().collect()}
    totals = np.array([[sizes.get((f, k), 0) for k in (0, 1)] for f in range(FOLDS)])
    rate = (totals[:, 1].sum() + 1) / (totals[:, 0].sum() + 1)
    counted = map_batches(sample, count, "term long, cell int, n long", "text").groupBy("term").agg(*cells)
    frequent = counted.where((toxic >= 3) & (toxic >= 4 * float(rate) * other)).orderBy(toxic.desc(), "term").limit(terms).toPandas()
    counts = {c: frequent[c].to_numpy() for c in frequent.columns}
    parts = [_lexicon(counts, totals, f) for f in range(FOLDS)]

    def see(batch: pa.RecordBatch) -> pa.RecordBatch:
        folds, x = batch.column("fold").to_numpy(), np.zeros((len(batch), FEATURES))
        for f in np.unique(folds):
            x[folds == f] = features(batch.column("text").filter(pa.array(folds == f)), parts[f])
        x = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), FEATURES).cast(pa.list_(pa.float64()))
        return pa.record_batch([batch.column("fold"), batch.column("toxic"), batch.column("weight"), x], names=["fold", "toxic", "weight", "x"])

    seen = map_batches(sample, see, "fold int, toxic int, weight double, x array<double>", "text").toPandas()
    if not len(seen):
        return ToxicityModel(parts[0], boost(np.zeros((0, FEATURES)), np.zeros(0), np.zeros(0), 0), (np.zeros(1), np.full(1, 0.5)))
    x = np.stack(seen["x"].to_numpy())
    y, folds = seen["toxic"].to_numpy().astype(float), seen["fold"].to_numpy()
    weight = seen["weight"].to_numpy() / seen["weight"].min()  # the rarer label counts as it is, so the trees' limits keep their sense
    order = np.lexsort([*x.T, y, folds])
    x, y, folds, weight = x[order], y[order], folds[order], weight[order]
    apart = np.zeros(len(y))
    for f in np.unique(folds):
        apart[folds == f] = boost(x[folds != f], y[folds != f], weight[folds != f]).margin(x[folds == f]) if (folds != f).any() else 0
    return ToxicityModel(_lexicon(counts, totals, None), boost(x, y, weight), isotonic(apart, y, weight))


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The probability that each whole text is toxic: ``doc_id, score, predicted``.

    ``predicted`` is 1 from ``threshold`` on. A null text scores as an empty one."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        value = model.score(batch.column("text"))
        return pa.record_batch([batch.column("doc_id"), pa.array(value), pa.array((value >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(rows, score, "doc_id long, score double, predicted int", "text")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``documents`` whose whole text scores below ``threshold``, with all columns."""

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(model.score(batch.column("text")) < threshold))

    return map_batches(documents, keep, documents.schema, "text")
