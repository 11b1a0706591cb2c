"""Near copies among embeddings: balanced binary codes, multi-index tables, exact cosines.

Iterative quantisation learns a rotation under which the signs of a vector's components make a
balanced code. Near vectors agree in most bits, so they agree wholly in at least one of several
tables that each look at a few bits. The rows that meet in a table are compared by the cosine of
the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .links import components, links_by_key
from .tables import sample_by_class, stored
from .text import mix

#: Bits of a code, tables, and bits that each table looks at. Vectors at cosine 0.98 differ in a
#: bit with probability 0.064 and so meet in one of 12 tables of 16 bits with probability 0.99.
BITS, TABLES, WIDTH = 64, 12, 16


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows in double precision, shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(vectors: np.ndarray, bits: int = BITS, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the code: principal axes, then the rotation that brings
    the projected vectors nearest to the corners of a cube, found by alternating least squares.

    Vectors of fewer components than ``bits`` would give all tables the same bits. Their code goes on
    with the signs under further turns of that rotation, until each table can have bits of its own."""
    vectors = _unit(vectors)
    mean = vectors.mean(axis=0)
    _, axes = np.linalg.eigh((vectors - mean).T @ (vectors - mean) / len(vectors))
    axes = axes[:, ::-1][:, :bits]
    seen = (vectors - mean) @ axes
    width, rng = axes.shape[1], np.random.default_rng(7)
    turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(seen.T @ np.where(seen @ turn >= 0, 1.0, -1.0))
        turn = u @ v
    further = 0 if width >= bits else -(-TABLES * WIDTH // width) - 1
    turns = [np.eye(width), *(np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in range(further))]
    return mean, np.hstack([axes @ turn @ t for t in turns])


def near_vectors(vectors: DataFrame, cosine: float = 0.98, sample: int = 20_000) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of float or double) and ``label``; other
    columns are ignored. Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest vec_id reachable by links) and ``kept`` (whether that is
    the row itself). Rows without a label or vec_id, and vectors that are null, empty, zero or hold
    null or non-finite components, link with nothing and are kept. Vectors of different length do
    not link. Rows that share a vec_id count as one node of the links.

    Equal vectors are counted first and compared once. The rotation is fitted on about ``sample``
    vectors; every vector is indexed, and no link below ``cosine`` is returned."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fine = fine & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select(
        "vec_id",
        "embedding",
        F.xxhash64("label", F.size("embedding")).alias("kind"),
        F.xxhash64("label", "embedding").alias("h1"),
        F.hash("embedding", "label").alias("h2"),
        F.coalesce(fine, F.lit(False)).alias("fine"),
    )
    distinct = stored(
        rows.where("fine").groupBy("kind", "h1", "h2").agg(
            F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")
        ),
        "vectors",
    )
    longest = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    drawn = sample_by_class(distinct.withColumn("all", F.lit(1)), "all", F.col("h1"), sample).select("embedding").toArrow()
    if drawn.num_rows:
        mean, projection = learn_rotation(_matrix(drawn.column(0), longest))
    else:
        mean, projection = np.zeros(longest), np.eye(longest)
    bits = projection.shape[1]
    rng = np.random.default_rng(11)
    if bits >= TABLES * WIDTH:
        chosen = rng.permutation(bits)[: TABLES * WIDTH].reshape(TABLES, WIDTH)
    else:
        chosen = np.stack([rng.permutation(bits)[: min(WIDTH, bits)] for _ in range(TABLES)])

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 2 ** np.arange(chosen.shape[1])
        for batch in batches:
            code = (_unit(_matrix(batch.column("embedding"), longest)) - mean) @ projection >= 0 if len(batch) else np.zeros((0, bits), bool)
            cells = np.stack([code[:, c] @ weights for c in chosen], axis=1).astype(np.int32)
            cells = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * TABLES, pa.array(cells.ravel()))
            yield pa.record_batch([*batch.columns, cells], names=[*batch.schema.names, "cells"])

    kind = distinct.schema["embedding"].dataType.simpleString()
    coded = distinct.select("id", "copies", "kind", "embedding").mapInArrow(
        index, f"id long, copies long, kind long, embedding {kind}, cells array<int>"
    )
    posted = coded.select("*", F.posexplode("cells").alias("table", "cell")).withColumn("key", F.xxhash64("kind", "table", "cell"))

    def prepare(table: pa.Table) -> tuple[np.ndarray, ...]:
        cells = table["cells"].combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
        place = mix(table["kind"].to_numpy().astype(np.uint64)) + table["table"].to_numpy().astype(np.uint64)
        return _unit(_matrix(table["embedding"], longest)), cells, place, table["table"].to_numpy()

    def linked(data: tuple[np.ndarray, ...], a: slice, b: slice) -> np.ndarray:
        unit, cells, place, table = data
        found = (unit[a] @ unit[b].T >= cosine) & (place[a][:, None] == place[b])
        for t in range(int(table[a.start]) if found.any() else 0):  # a pair counts in the first table where it meets
            found &= cells[a, t][:, None] != cells[b, t]
        return found

    met = stored(links_by_key(posted.drop("cell"), prepare, linked, "vectors"), "vector-links")
    groups = components(met.select(F.col("id").alias("a"), F.col("root").alias("b")), "vector-groups")
    counts = met.groupBy("id").agg(F.sum("links").alias("links"))
    known = stored(
        distinct.select("h1", "h2", "kind", "id", "copies").join(counts, "id", "left").join(groups, "id", "left")
        .select("h1", "h2", "kind", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
        .withColumn("fine", F.lit(True)),
        "vector-classes",
    )
    return rows.drop("embedding").join(known, ["h1", "h2", "kind", "fine"], "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(True)).alias("kept"),
    )
