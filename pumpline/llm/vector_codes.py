"""Vector codes: each vector becomes one byte per part, the index of the nearest codebook entry.

Entries are searched by their component sums. Of two vectors of n components, the squared gap of
the sums is at most n times the squared distance. So the search starts at the entries whose sums
are next to the part's own, moves outward, and ends where the gap alone exceeds the best distance.

All arithmetic is on integers, so that codes and codebooks do not depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

#: Vectors that a task searches for at once.
BATCH = 1 << 14


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry of each part; the lower index wins ties."""
    n, width = parts.shape
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    entries, sums, last = entries[order], sums[order], len(order)
    own = parts.sum(axis=1)
    index, best = np.full(n, last), np.full(n, np.iinfo(np.int64).max)
    right = np.searchsorted(sums, own)
    left = right - 1
    # A gap beyond either end of the list is larger than any distance.
    none = np.iinfo(np.int64).max
    rows = np.arange(n)
    while len(rows):
        down = np.where(left >= 0, own[rows] - sums[np.maximum(left, 0)], none)
        up = np.where(right < last, sums[np.minimum(right, last - 1)] - own[rows], none)
        gap = np.minimum(down, up)
        # Compared as floats with a margin, since squared gaps may exceed 64 bits; looking at one
        # entry too many is harmless.
        go = (gap < none) & (gap.astype(float) ** 2 <= best[rows].astype(float) * width * (1 + 1e-9))
        rows, left, right, lower = rows[go], left[go], right[go], (down <= up)[go]
        at = np.where(lower, left, right)
        distance = ((parts[rows] - entries[at]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < index[rows]))
        best[rows[better]], index[rows[better]] = distance[better], order[at[better]]
        left, right = left - lower, right + ~lower
    return index, best


@dataclass
class Codebooks:
    """``entries[part, index]`` holds the integer components of an entry."""

    entries: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes and squared distances, one column per part."""
        parts = vectors.reshape(len(vectors), len(self.entries), -1)
        found = [nearest(parts[:, i], e) for i, e in enumerate(self.entries)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def sha256(self) -> str:
        """A checksum of all components as decimal numbers, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _usable(vector: Column) -> Column:
    """Whether all components are there and small enough, which NaN and infinity are not."""
    limit = 2**22 / F.sqrt(F.size(vector))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) <= limit)), F.lit(False))


def _vectors(column: pa.Array) -> np.ndarray:
    """Components times 256, rounded down."""
    return np.floor(column.flatten().to_numpy().astype(float) * 256).astype(np.int64).reshape(len(column), -1)


def _map(vectors: DataFrame, rows: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BATCH):
                yield rows(batch.slice(first, BATCH))

    return vectors.mapInArrow(run, schema)


def _totals(books: Codebooks, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Number and component sums of the parts nearest to each entry."""
    vectors = _vectors(batch.column("vector"))
    index, _ = books.encode(vectors)
    n_parts, n_entries, width = books.entries.shape
    slot = (index + np.arange(n_parts) * n_entries).ravel()
    sums = np.zeros((n_parts * n_entries, width), np.int64)
    np.add.at(sums, slot, vectors.reshape(-1, width))
    count = np.bincount(slot, minlength=len(sums))
    used = np.flatnonzero(count)
    return pa.record_batch(
        [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))), pa.array(np.repeat(count[used], width)), pa.array(sums[used].ravel())],
        names=["slot", "position", "n", "total"],
    )


def learn_codebooks(vectors: DataFrame, n_entries: int, n_parts: int, rounds: int) -> Codebooks:
    """Start from the vectors of the smallest ids, then move each entry to the mean of its parts,
    rounded down; entries without parts stay. Only the codebooks pass through the driver."""
    seeds = vectors.orderBy("vec_id", "vector").limit(n_entries).select("vector").toArrow().combine_chunks()["vector"].combine_chunks()
    books = Codebooks(np.ascontiguousarray(_vectors(seeds).reshape(len(seeds), n_parts, -1).transpose(1, 0, 2)))
    for _ in range(rounds):
        found = _map(vectors.select("vector"), lambda b, books=books: _totals(books, b), "slot long, position long, n long, total long")
        means = found.groupBy("slot", "position").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()
        entries = books.entries.copy()
        entries.reshape(-1, entries.shape[2])[means["slot"], means["position"]] = means["total"].to_numpy() // means["n"].to_numpy()
        books = Codebooks(entries)
    return books


def compress(embeddings: DataFrame, n_entries: int = 64, n_parts: int = 16, rounds: int = 2) -> DataFrame:
    """Codes of all usable vectors: ``vec_id, code, error, label_error, codebooks_sha256``.

    ``code`` has two hexadecimal digits per part, ``error`` is the squared distance between the
    vector and what the code stands for, in units of 1/256, and ``label_error`` its sum over all rows
    of the same label, nulls together. Vectors are left out that are null, hold null or non-finite
    components, or have another length than most; so are those with components so large
    (2**22 / sqrt(length)) that an error might not fit a long. Lengths must divide by ``n_parts``;
    others count as unusable. With fewer vectors than ``n_entries``, all become entries. Rows of equal
    id are coded alike. Other columns are left out."""
    if n_entries > 256:
        raise ValueError("a code has one byte per part: at most 256 entries")
    length = F.size("vector")
    rows = embeddings.select("vec_id", "label", F.col("embedding").alias("vector")).where(_usable(F.col("vector")) & (length % n_parts == 0))
    usual = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(length == (usual["length"] if usual else 0))
    books = learn_codebooks(rows, n_entries, n_parts, rounds) if usual else Codebooks(np.zeros((n_parts, 0, 1), np.int64))

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        index, distance = books.encode(_vectors(batch.column("vector")))
        code = [row.tobytes().hex() for row in index.astype(np.uint8)]
        return pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array(code), pa.array(distance.sum(axis=1))], names=["vec_id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = stored(_map(rows, encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"), "codes")
    # One row per label, written first, so that Spark knows its size when it plans the join.
    labels = stored(coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")), "label-errors")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
