"""Properties on generated inputs: order and partitioning do not matter, filling keeps
observations, networks are independent, transfers cancel, and the segment series equals the
direct fill for every method."""

from datetime import datetime, timedelta

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pumpline import config, schemas
from pumpline.operators import balance, segments, timeline

from .frames import assert_same_rows

START = datetime(2024, 3, 1)

reading = st.tuples(
    st.sampled_from(["n1", "n2"]),
    st.sampled_from(["a", "b", "c"]),
    st.integers(min_value=0, max_value=6 * 3600),
    st.one_of(st.floats(min_value=-50, max_value=500, allow_nan=False), st.just(7.0)),
)
method_choice = st.sampled_from(list(config.FILL_METHODS))

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _raw(spark, rows):
    seen = {}
    for net, sig, sec, v in rows:
        seen[(net, sig, sec)] = v
    data = [(n, s, START + timedelta(seconds=sec), float(v)) for (n, s, sec), v in seen.items()]
    return spark.createDataFrame(data, schemas.SERIES)


def _methods(spark, choices):
    return spark.createDataFrame(
        [(n, s, m) for (n, s), m in choices.items()], "network_id string, signal string, method string"
    )


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=40), picks=st.lists(method_choice, min_size=6, max_size=6))
def test_segment_series_equals_direct_fill(spark, rows, picks):
    raw = _raw(spark, rows)
    keys = [(n, s) for n in ("n1", "n2") for s in ("a", "b", "c")]
    methods = _methods(spark, dict(zip(keys, picks)))
    fast = segments.resampled_by_segments(raw, methods).toPandas()
    dense = timeline.resampled_series_dense(raw, methods).toPandas()
    assert_same_rows(fast, dense, rtol=1e-9, atol=1e-6)


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=40), method=method_choice)
def test_fill_keeps_observations_and_ignores_partitioning(spark, rows, method):
    raw = _raw(spark, rows)
    keys = [(n, s) for n in ("n1", "n2") for s in ("a", "b", "c")]
    methods = _methods(spark, {k: method for k in keys})
    filled = timeline.fill_gaps(raw, methods)
    kept = filled.join(raw.withColumnRenamed("value", "observed"), ["network_id", "signal", "ts"])
    assert kept.where(F.col("value") != F.col("observed")).count() == 0
    assert kept.count() == raw.count()
    shuffled = timeline.fill_gaps(raw.repartition(5).orderBy(F.rand(3)), methods).toPandas()
    assert_same_rows(shuffled, filled.toPandas())


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=40))
def test_networks_do_not_affect_each_other(spark, rows):
    raw = _raw(spark, rows)
    both = timeline.resampled_series(raw, None).where("network_id = 'n1'").toPandas()
    alone = timeline.resampled_series(raw.where("network_id = 'n1'"), None).toPandas()
    assert_same_rows(both, alone)


@SETTINGS
@given(values=st.lists(st.floats(min_value=0, max_value=100, allow_nan=False), min_size=1, max_size=12))
def test_transfers_cancel_in_network_total(spark, values):
    catalog = spark.createDataFrame(
        [("t1", "q_ab", "Flow", "A", "B", None, "n1"), ("t2", "q_bc", "Flow", "B", "C", None, "n1"),
         ("t3", "q_ca", "Flow", "C", "A", None, "n1")],
        schemas.TAG_CATALOG,
    )
    areas = spark.createDataFrame([(a, f"{a}_net", "n1") for a in "ABC"], schemas.AREAS)
    series = spark.createDataFrame(
        [("n1", s, START + timedelta(minutes=15 * i), float(v) if i % 3 else None)
         for i, v in enumerate(values) for s in ("q_ab", "q_bc", "q_ca")],
        schemas.SERIES,
    )
    totals = balance.flow_balance(series, catalog, areas).groupBy("ts").agg(F.sum("value").alias("t")).toPandas()
    assert np.allclose(totals["t"], 0.0)
