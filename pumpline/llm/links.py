"""Comparing rows that share a key, and the connected groups that their links form."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

#: Rows of one key that a task compares at once with as many others.
BLOCK = 1000


def _roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row of a links matrix reaches within the matrix, by side."""
    top = np.iinfo(np.int64).max
    a, b = left.copy(), right.copy()
    while True:
        new_a = np.minimum(a, np.where(linked, b[None, :], top).min(axis=1, initial=top))
        new_b = np.minimum(b, np.where(linked, new_a[:, None], top).min(axis=0, initial=top))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def links_by_key(
    rows: DataFrame,
    prepare: Callable[[pa.Table], Any],
    linked: Callable[[Any, slice, slice], np.ndarray],
    name: str,
) -> DataFrame:
    """Compare all rows of equal ``key`` (long) and return ``id, root, links`` for the linked ones.

    ``prepare`` turns a table of several keys into arrays; ``linked`` gives the matrix of links
    between two ranges of its rows. ``links`` sums the ``copies`` of the rows linked to a row and
    ``root`` is the smallest id that it reaches under this key, so no pair leaves its task. Keys
    with one row end early. A key of many rows is dealt into blocks of about BLOCK rows, and each
    pair of blocks is a group of its own: no task holds more than two blocks of a key."""
    sizes = stored(rows.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), f"{name}-sizes")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit("block")), F.col("blocks")).cast("int")
    groups = (
        rows.join(sizes, "key")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("size", "blocks", "other")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high", "own")
    )

    def compare(table: pa.Table) -> pa.RecordBatch:
        key, low, high, own, ids, copies = (table[c].to_numpy() for c in ("key", "low", "high", "own", "id", "copies"))
        new = np.ones(len(key) + 1, bool)
        new[1:-1] = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        edge = np.flatnonzero(new)
        data = prepare(table)
        found = []
        for i in np.flatnonzero(np.diff(edge) > 1):
            s, e = int(edge[i]), int(edge[i + 1])
            cut = e if low[s] == high[s] else s + int(np.searchsorted(own[s:e], high[s]))
            left, right = slice(s, cut), slice(s if cut == e else cut, e)
            if left.start == left.stop or right.start == right.stop:
                continue
            m = linked(data, left, right)
            if cut == e:
                np.fill_diagonal(m, False)
            if not m.any():
                continue
            a, b = _roots(m, ids[left], ids[right])
            found.append((ids[left], a, m @ copies[right]))
            if cut != e:
                found.append((ids[right], b, copies[left] @ m))
        parts = [np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found, strict=True) if found else [()] * 3)]
        keep = parts[2] > 0
        return pa.record_batch([pa.array(x[keep].astype(np.int64)) for x in parts], names=["id", "root", "links"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            last = [batch.column(c)[len(batch) - 1] for c in ("key", "low", "high")]
            same = np.logical_and.reduce([batch.column(c).to_numpy() == x.as_py() for c, x in zip(("key", "low", "high"), last, strict=True)])
            tail = int(np.argmax(same))
            if tail or held and [held[-1].column(c)[0] for c in ("key", "low", "high")] != last:
                yield compare(pa.Table.from_batches([*held, batch.slice(0, tail)], batch.schema).combine_chunks())
                held = []
            held.append(batch.slice(tail))
        if held:
            yield compare(pa.Table.from_batches(held).combine_chunks())

    return groups.mapInArrow(run, "id long, root long, links long")


def components(edges: DataFrame, name: str) -> DataFrame:
    """Connected groups of the links ``a, b`` (long): ``id, component`` for every id that is not
    the smallest of its group; ``component`` is that smallest id.

    Each pass ties every node's larger neighbours, then its smaller ones, to its smallest
    neighbour. All links thus turn into stars around the smallest ids, in a number of passes that
    grows with the logarithm of the longest path. The minima are stored tables, so that adaptive
    execution can split the join of a node with very many links."""
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs, before = stored(pairs, f"{name}-links"), None
    while True:
        state = pairs.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if state == before or not state["n"]:
            return pairs.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state
        both = pairs.union(pairs.select("v", "u"))
        low = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), f"{name}-low")
        larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = stored(larger, f"{name}-links")
        low = stored(larger.groupBy("u").agg(F.min("v").alias("m")), f"{name}-low")
        smaller = larger.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(smaller.union(low.select("u", "m")).distinct(), f"{name}-links")
