"""Near copies among texts: MinHash coordinates in an inverted index, confirmed on full sets.

A text is the set of its word runs (shingles). Each coordinate of its MinHash signature agrees
between two texts with a probability equal to the Jaccard similarity of their sets. Texts are
posted under their coordinate values; those that agree in enough coordinates are candidates, and
their whole sets decide.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .links import components, links_by_key
from .tables import map_batches, stored
from .text import SPACE, Spans, mix, utf8, windows

#: Coordinates of a signature, and the chance to miss a pair that is just similar enough.
COORDINATES, MISS = 32, 0.001
_SEEDS = np.random.default_rng(3).integers(0, 1 << 63, COORDINATES, dtype=np.uint64)


def least_matches(percent: int, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """The largest number of equal coordinates that a pair at ``percent`` similarity falls short of
    with a probability of ``miss`` at most."""
    p, below, n = percent / 100, 0.0, 0
    while n < coordinates and (below := below + math.comb(coordinates, n) * p**n * (1 - p) ** (coordinates - n)) <= miss:
        n += 1
    return max(1, n)


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and where each text's begin.

    Words are parted by ASCII white space and compared without the case of A-Z. A text of fewer
    words than ``width`` has its whole sequence as the one shingle, and one without words none."""
    data, offsets = utf8(column)
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    words = Spans(data, offsets, ~SPACE)
    hashes = words.hash() if len(words) else np.zeros(0, np.uint64)
    at, value = windows(words, hashes, width)
    text = words.text[at]
    counts = np.diff(words.first)
    for n in range(1, width):
        row = np.flatnonzero(counts == n)
        whole = np.full(len(row), n, np.uint64)
        for i in range(n):
            whole = mix(whole * np.uint64(5) + hashes[words.first[row] + i])
        text, value = np.concatenate([text, row]), np.concatenate([value, whole])
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(column) + 1))


def _sketch(width: int):
    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        value, first = shingles(batch.column("text"), width)
        sizes = np.diff(first)
        full = np.flatnonzero(sizes)
        signature = np.zeros((len(batch), COORDINATES), np.int64)
        keys = np.zeros((2, len(batch)), np.uint64)
        if len(full):
            begin = first[:-1][full]
            for i, seed in enumerate(_SEEDS):
                x = (value ^ seed) * np.uint64(0xD6E8FEB86659FD93)
                x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                signature[full, i] = (np.minimum.reduceat(x, begin) >> np.uint64(1)).astype(np.int64)
            keys[0, full] = np.add.reduceat(value, begin)
            keys[1, full] = np.add.reduceat(mix(value + np.uint64(9)), begin)
        offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, COORDINATES, 0))]).astype(np.int32)
        signature = pa.ListArray.from_arrays(offsets, pa.array(signature[full].ravel()))
        return pa.record_batch(
            [batch.column("doc_id"), pa.array(sizes.astype(np.int64)), *(pa.array(k.view(np.int64)) for k in keys), signature],
            names=["doc_id", "n_shingles", "k1", "k2", "signature"],
        )

    return sketch


def near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose shingle sets have ``100 * intersection >= percent * union``.

    ``documents`` has ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id reachable by links) and
    ``kept`` (whether that is the row itself). Texts that are null or hold no words link with
    nothing and are kept, as are rows without a doc_id. Rows that share a doc_id count as one node.

    Texts with equal sets are one class and are compared once. A pair needs ``least_matches`` equal
    coordinates, so it shares a value among the few rarest values of each of its texts; only those
    are posted, and passages that many texts share make no long lists. The texts that such matches
    connect are then compared in full, block by block."""
    needed = least_matches(percent)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(
        map_batches(texts, _sketch(width), "doc_id long, n_shingles long, k1 long, k2 long, signature array<long>", "text"), "sketches"
    )
    classes = stored(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("k1", "k2", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")),
        "text-classes",
    )
    coordinates = classes.select("id", F.posexplode("signature").alias("at", "value")).select("id", F.xxhash64("at", "value").alias("key"))
    shared = stored(coordinates.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "shared-coordinates")
    prefix = (
        coordinates.join(shared, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("texts", "key"))).alias("common"))
        .where(F.size("common") >= needed)
        .select("id", F.explode(F.slice("common", F.lit(1), F.size("common") - (needed - 1))).alias("x"))
        .select("id", "x.key")
    )
    posted = prefix.join(classes.select("id", "signature"), "id").withColumn("copies", F.lit(1).cast("long"))

    def signatures(table: pa.Table) -> np.ndarray:
        return table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)

    def alike(signature: np.ndarray, a: slice, b: slice) -> np.ndarray:
        equal = np.zeros((a.stop - a.start, b.stop - b.start), np.uint8)
        for i in range(COORDINATES):
            equal += signature[a, i][:, None] == signature[b, i]
        return equal >= needed

    found = links_by_key(posted, signatures, alike, "coordinates")
    found = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), "candidates")
    members = stored(found.union(found.select("component", "component")).distinct(), "candidate-groups")
    full = texts.join(members, texts.doc_id == members.id).select(F.col("component").alias("key"), "id", F.lit(1).cast("long").alias("copies"), "text")

    def sets(table: pa.Table) -> list[np.ndarray]:
        out: list[np.ndarray] = []
        for part in table.to_batches(max_chunksize=500):
            value, first = shingles(part.column("text"), width)
            out += np.split(value, first[1:-1])
        return out

    def similar(sets: list[np.ndarray], a: slice, b: slice) -> np.ndarray:
        left, right = sets[a], sets[b]
        n, m = (np.array([len(x) for x in side]) for side in (left, right))
        common = _common(left, right)
        return 100 * common >= percent * (n[:, None] + m - common)

    edges = links_by_key(full, sets, similar, "full-sets").select(F.col("id").alias("a"), F.col("root").alias("b"))
    groups = components(edges, "text-groups")
    known = stored(
        classes.select("k1", "k2", "n_shingles", "id").join(groups, "id", "left")
        .select("k1", "k2", "n_shingles", F.coalesce("component", "id").alias("component")),
        "text-components",
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.drop("signature").join(known, ["k1", "k2", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets on the left with all on the right."""
    value = np.concatenate([*left, *right])
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in [*left, *right]])
    order = np.argsort(value, kind="stable")
    value, row = value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], column[shared]
    common = np.zeros((len(left), len(right)), np.int64)
    step = 2048
    for edge in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        s, e = np.searchsorted(column, [edge, edge + step])
        if s == e:
            continue
        has = np.zeros((len(left) + len(right), step), np.float32)
        has[row[s:e], column[s:e] - edge] = 1
        common += (has[: len(left)] @ has[len(left) :].T).astype(np.int64)
    return common


def drop_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The first document of each group of near copies, with all columns.

    Rows that share a doc_id are one document, of which one row stays, the same in every run. Rows
    without a doc_id stay."""
    kept = near_copies(documents, width, percent).where("kept and doc_id is not null").select(F.col("doc_id").alias("_id")).distinct()
    rows = documents.select("doc_id", F.struct("*").alias("row"), F.xxhash64("text").alias("order"))
    first = rows.join(stored(kept, "kept-texts"), F.col("doc_id") == F.col("_id"), "left_semi").groupBy("doc_id").agg(F.min_by("row", "order").alias("row"))
    return first.select("row").union(rows.where("doc_id is null").select("row")).select(*(F.col("row")[c].alias(c) for c in documents.columns))
