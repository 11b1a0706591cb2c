"""Small hand-built inputs with hand-computed results for the surprising semantics."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpline import config, schemas
from pumpline.operators import balance, band, coverage, quality, regression, timeline, training


def _ts(minutes):
    return datetime(2024, 1, 1) + timedelta(minutes=minutes)


def _series(spark, rows):
    return spark.createDataFrame([("n1", s, _ts(m), v) for s, m, v in rows], schemas.SERIES)


def test_fill_methods_on_shared_timeline(spark):
    # Signal a reports at minutes 1 and 11, b at 0, 2, 16 and 50; the timeline is their union.
    raw = _series(spark, [("a", 1, 10.0), ("a", 11, 40.0), ("b", 0, 1.0), ("b", 2, 3.0), ("b", 16, 5.0), ("b", 50, 6.0)])
    expected = {
        "linear": [None, 10, 25, 40, 40, 40],
        "time": [None, 10, 13, 40, 40, 40],
        "ffill": [None, 10, 10, 40, 40, 40],
        "bfill": [10, 10, 40, 40, None, None],
        "nearest": [None, 10, 10, 40, None, None],
        "zero": [None, 10, 10, 40, None, None],
        "slinear": [None, 10, 13, 40, None, None],
    }
    for method, values in expected.items():
        methods = spark.createDataFrame([("n1", "a", method)], "network_id string, signal string, method string")
        got = timeline.fill_gaps(raw, methods).where("signal = 'a'").orderBy("ts").toPandas()["value"].tolist()
        got = [None if v is None or np.isnan(v) else round(v, 9) for v in got]
        assert got == values, method
    b = timeline.fill_gaps(raw, None).where("signal = 'b'").orderBy("ts").toPandas()["value"].tolist()
    assert b == [1, 2, 3, 4, 5, 6]


def test_fill_then_resample(spark):
    raw = _series(spark, [("a", 1, 10.0), ("a", 11, 40.0), ("b", 0, 1.0), ("b", 2, 3.0), ("b", 16, 5.0), ("b", 50, 6.0)])
    out = timeline.resampled_series(raw, None).orderBy("signal", "ts").toPandas()
    a = out[out.signal == "a"]["value"].tolist()
    b = out[out.signal == "b"]["value"].tolist()
    assert a[0] == 25 and a[1] == 40 and np.isnan(a[2]) and a[3] == 40
    assert b[0] == 2.5 and b[1] == 5 and np.isnan(b[2]) and b[3] == 6
    counts = coverage.hourly_counts(raw).toPandas().set_index("signal")["n"].to_dict()
    assert counts == {"a": 2, "b": 4}


def test_quality_code_precedence(spark):
    values = [100.0, 600.0, 601.0, 601.0, 99.0, None, 99.0, 300.0]
    for kind, codes in [("Pressure", [1, 1, 2, 4, 3, 7, 3, 1]), ("Flow", [1, 1, 1, 4, 1, 7, 1, 1])]:
        series = _series(spark, [("s", 15 * i, v) for i, v in enumerate(values)])
        kinds = spark.createDataFrame([("n1", "s", kind)], "network_id string, signal string, kind string")
        got = quality.quality_codes(series, kinds).orderBy("ts").toPandas()["code"].tolist()
        assert got == codes, kind


def test_balance_counts_missing_as_zero(spark):
    catalog = spark.createDataFrame(
        [
            ("t1", "q_in", "Flow", None, "north", None, "n1"),
            ("t2", "q_x", "Flow", "north", "south", None, "n1"),
            ("t3", "q_ghost", "Flow", None, "south", None, "n1"),
        ],
        schemas.TAG_CATALOG,
    )
    areas = spark.createDataFrame(
        [("north", "north_net", "n1"), ("south", "south_net", "n1"), ("island", "island_net", "n1")], schemas.AREAS
    )
    series = _series(spark, [("q_in", 0, 100.0), ("q_x", 0, 30.0), ("q_in", 15, None), ("q_x", 15, 30.0), ("q_in", 30, None), ("q_x", 30, None)])
    out = balance.flow_balance(series, catalog, areas).toPandas().pivot(index="ts", columns="area", values="value")
    assert out["north"].tolist() == [70, -30, 0]
    assert out["south"].tolist() == [30, 30, 0]
    assert out["island"].tolist() == [0, 0, 0]


def _fit_row_table(spark, point_flow, station_flow):
    rows = []
    for i, (qp, qs) in enumerate(zip(point_flow, station_flow)):
        xs = [100.0 + i, float(qs)]
        rows.append(("n1", "fit", "Flow", 10.0, _ts(15 * i), xs + [float(qp)], 500.0 + i, 300.0 - i, float(qp)))
    df = spark.createDataFrame(
        rows,
        "network_id string, fit_name string, regime string, min_flow double, ts timestamp_ntz, "
        "xs array<double>, p_station double, p_point double, flow double",
    )
    return df


def test_regime_step_order(spark):
    point_flow = [20, 5, 25, 10, 4, 30, 3]
    station_flow = [1, 2, 3, 4, 2, 2, 7]
    base = _fit_row_table(spark, point_flow, station_flow)
    flow = base
    zero = base.withColumn("regime", F.lit(config.ZERO_FLOW)).withColumn("fit_name", F.lit("zero")).withColumn("xs", F.slice("xs", 1, 2))
    none = base.withColumn("regime", F.lit(config.NO_FLOW)).withColumn("fit_name", F.lit("none")).withColumn("xs", F.slice("xs", 1, 2))
    rows = flow.unionByName(zero).unionByName(none)
    kept = training.training_sets(rows).toPandas()
    kept["row"] = kept["ts"].map(lambda t: int((t - datetime(2024, 1, 1)).total_seconds() // 900) + 1)
    by_fit = kept.groupby("fit_name")["row"].apply(sorted).to_dict()
    assert by_fit["none"] == [2, 3, 4, 5, 7]
    assert by_fit["fit"] == [3]
    assert by_fit["zero"] == [7]


def _training(spark, features, targets, fit="f"):
    rows = [("n1", fit, [float(x) for x in f], float(t), ["x%d" % i for i in range(len(f))]) for f, t in zip(features, targets)]
    return spark.createDataFrame(
        rows, "network_id string, fit_name string, features array<double>, target double, feature_names array<string>"
    )


def test_regression_and_metrics(spark):
    train = _training(spark, [[1], [4], [9], [16]], [4, 8, 20, 32])
    grid = spark.createDataFrame([("n1", "f")], "network_id string, fit_name string")
    sol = regression.fit_ols(train, grid).first()
    assert sol["n"] == 4
    assert sol["coefficients"][0] == pytest.approx(1.922481, abs=1e-6)
    assert sol["intercept"] == pytest.approx(1.581395, abs=1e-6)
    m = regression.fit_metrics(train, regression.fit_ols(train, grid)).first()
    assert m["mse"] == pytest.approx(0.806202, abs=1e-6)
    assert m["rmse"] == pytest.approx(0.897887, abs=1e-6)
    assert m["r2"] == pytest.approx(0.993282, abs=1e-6)
    s = regression.standardize(train).first()
    assert s["mean"] == pytest.approx(7.5) and s["scale"] == pytest.approx(5.678908, abs=1e-6)


def test_duplicated_feature_splits_weight(spark):
    train = _training(spark, [[1, 1], [4, 4], [9, 9], [16, 16]], [4, 8, 20, 32])
    grid = spark.createDataFrame([("n1", "f")], "network_id string, fit_name string")
    c = regression.fit_ols(train, grid).first()["coefficients"]
    assert c[0] == pytest.approx(1.922481 / 2, abs=1e-6) and c[1] == pytest.approx(c[0], abs=1e-9)


def test_constant_feature_gets_zero(spark):
    train = _training(spark, [[1, 5], [4, 5], [9, 5], [16, 5]], [4, 8, 20, 32])
    grid = spark.createDataFrame([("n1", "f"), ("n1", "empty")], "network_id string, fit_name string")
    out = {r["fit_name"]: r for r in regression.fit_ols(train, grid).collect()}
    assert out["f"]["coefficients"][1] == pytest.approx(0.0, abs=1e-9)
    assert out["empty"]["n"] == 0 and out["empty"]["coefficients"] is None


def test_planted_model_is_recovered(spark):
    rng = np.random.default_rng(7)
    n = 400
    area, q1, q = rng.uniform(10, 50, n), rng.uniform(1, 20, n), rng.uniform(0, 20, n)
    drop = 5 + 0.002 * area**2 + 0.01 * q1**2 + 0.03 * q**2
    train = _training(spark, np.stack([area**2, q1**2, q**2], axis=1).tolist(), drop.tolist())
    grid = spark.createDataFrame([("n1", "f")], "network_id string, fit_name string")
    sol = regression.fit_ols(train, grid).first()
    assert sol["intercept"] == pytest.approx(5, abs=1e-6)
    assert np.allclose(sol["coefficients"], [0.002, 0.01, 0.03], atol=1e-9)
    assert regression.fit_metrics(train, regression.fit_ols(train, grid)).first()["mse"] < 1e-12


def test_best_model_tie_goes_to_first_station(spark):
    metrics = spark.createDataFrame(
        [("n1", "p-a-Flow", 5, 1.0), ("n1", "p-b-Flow", 5, 1.0), ("n1", "p-c-Flow", 0, None)],
        "network_id string, fit_name string, n long, mse double",
    )
    grid = spark.createDataFrame(
        [("n1", "p-a-Flow", "p", "Flow", "a", 2), ("n1", "p-b-Flow", "p", "Flow", "b", 1), ("n1", "p-c-Flow", "p", "Flow", "c", 0)],
        "network_id string, fit_name string, point string, regime string, station string, station_order int",
    )
    assert regression.best_model(metrics, grid).first()["station"] == "b"


def test_band_classes_parameters_and_limits(spark):
    preds = spark.createDataFrame(
        [("n1", "p", _ts(15 * i), float(p), float(m)) for i, (p, m) in enumerate(
            [(100, 100), (120, 108), (200, 220), (280, 252), (300, 294), (400, 384)])],
        "network_id string, point string, ts timestamp_ntz, predicted double, measured double",
    )
    classes = band.prediction_classes(band.deviation_factor(preds))
    assert sorted(classes.toPandas()["class_id"].tolist()) == [0, 0, 1, 1, 2, 2]
    params = band.band_parameters(classes).orderBy("class_id").toPandas()
    assert np.allclose(params["avg_prediction"], [110, 240, 350])
    assert np.allclose(params["avg_factor"], [0.05, 0, 0.03], atol=1e-12)
    assert np.allclose(params["spread_low"], [0.045, 0.09, 0.009], atol=1e-12)
    assert np.allclose(params["spread_high"], [-0.045, -0.09, -0.009], atol=1e-12)
    limits = band.band_limits(band.band_interpolate(preds, band.band_parameters(classes))).orderBy("predicted").toPandas()
    assert np.allclose(limits["limit_low"], [9.5, 11.2, 18.333333, 20.44, 16.8, 15.6], atol=1e-6)
    assert np.allclose(limits["limit_high"], [0.5, -3.2, -11.666667, -14.84, -4.8, 8.4], atol=1e-6)
    assert np.allclose(limits["lower"], [90.5, 108.8, 181.666667, 259.56, 283.2, 384.4], atol=1e-6)
    assert np.allclose(limits["upper"], [99.5, 123.2, 211.666667, 294.84, 304.8, 391.6], atol=1e-6)


def test_density_box(spark):
    counts = [60, 0, 58, 59, 60, 60, 61, 62]
    raw = _series(spark, [("s", 60 * h + k * 0.5, 1.0) for h, c in enumerate(counts) for k in range(c)])
    catalog = spark.createDataFrame([("t", "s", "Flow", None, None, None, "n1"), ("u", "spare", "Flow", None, None, None, "n1")], schemas.TAG_CATALOG)
    out = {r["signal"]: r for r in coverage.density_summary(raw, catalog).collect()}
    s = out["s"]
    assert (s["q1"], s["median"], s["q3"]) == (58.75, 60.0, 60.25)
    assert (s["whisker_low"], s["whisker_high"], s["n_outliers"], s["n_hours"]) == (58, 62, 1, 8)
    assert out["spare"]["median"] == 0 and out["spare"]["below_target"] == 8
    avail = coverage.availability_timeline(raw).orderBy("start_ts").toPandas()["available"].tolist()
    assert avail == [1, 0, 1, 1, 1, 1, 1, 1]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_segment_resampling_equals_dense_fill(spark, data_root, scale):
    from pumpline.operators import ingest, segments
    from pumpline.sources.catalog import signal_methods
    from pumpline.sources.tables import Inputs

    from .frames import assert_same_rows

    i = Inputs(spark, f"{data_root}/{scale}")
    raw = ingest.raw_series(i.measurements, i.signals, i.tag_catalog)
    methods = signal_methods(i.tag_catalog)
    fast = segments.resampled_by_segments(raw, methods).toPandas()
    dense = timeline.resampled_series_dense(raw, methods).toPandas()
    assert_same_rows(fast, dense, rtol=1e-9, atol=1e-7)
