"""Vector codes against a direct search of all entries, in plain integers."""

import hashlib
import math

import numpy as np
import pytest

from pumpline.llm import vector_codes


def direct(rows, n_entries, n_parts, rounds):
    """Codes and errors of (id, components) rows, and the checksum of the codebooks."""
    rows = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // n_parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(n_parts)] for i, v in rows}
    books = [[cut[i][p] for i, _ in rows[:n_entries]] for p in range(n_parts)]

    def assign(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(n_parts):
            taken = {}
            for parts in cut.values():
                taken.setdefault(assign(p, parts[p])[1], []).append(parts[p])
            for k, parts in taken.items():
                books[p][k] = [sum(c) // len(parts) for c in zip(*parts, strict=True)]
    found = {i: [assign(p, parts[p]) for p in range(n_parts)] for i, parts in cut.items()}
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, hashlib.sha256(numbers.encode()).hexdigest()


@pytest.mark.parametrize(("n", "n_entries"), [(300, 64), (300, 7), (20, 64), (1, 64)])
def test_codes_match_a_direct_search(spark, n, n_entries):
    rng = np.random.default_rng(3)
    # Coarse values make many ties.
    rows = [(int(i), [float(x) for x in rng.integers(-3, 4, 32) / 64]) for i in rng.permutation(n)]
    labels = [None if i % 5 == 0 else i % 3 for i, _ in rows]
    odd = [None, [], [float("nan")] * 32, [None] * 32, [float("inf")] * 32, [1e30] * 32, [1.0]]
    data = [(i, v, x, "c") for (i, v), x in zip(rows, labels, strict=True)] + [(-1 - i, v, 0, "c") for i, v in enumerate(odd)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int, code string").repartition(3)
    expected, checksum = direct(rows, n_entries, 16, 2)
    found = vector_codes.compress(frame, n_entries).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected
    totals = {}
    for (i, _), label in zip(rows, labels, strict=True):
        totals[label] = totals.get(label, 0) + expected[i][1]
    label = {i: x for (i, _), x in zip(rows, labels, strict=True)}
    assert all(r.label_error == totals[label[r.vec_id]] and r.codebooks_sha256 == checksum for r in found)


def test_tables_without_usable_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes.compress(spark.createDataFrame([], schema)).collect() == []
    assert vector_codes.compress(spark.createDataFrame([(1, None, 1), (2, [float("nan")] * 16, 1)], schema)).collect() == []


def test_search_ends_early_but_finds_the_lowest_index():
    rng = np.random.default_rng(4)
    parts, entries = rng.integers(-9, 9, (500, 4)), rng.integers(-9, 9, (64, 4))
    distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
    index, best = vector_codes.nearest(parts, entries)
    assert (index == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()
