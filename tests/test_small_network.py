"""Jobs over a network small enough to work its results out by hand.

Station S feeds point P. The pressure drop between them is 10 + 0.5 x inflow² + 0.25 x station flow²
in every bin, so the fitted model must find these numbers and predict without error."""

from datetime import date, datetime, timedelta

import pytest

from pumpline import queries, schemas
from pumpline.operators import balance, band, coverage, prediction, topology
from pumpline.plans import jobs

N = 12
TIMES = [datetime(2024, 1, 1, 22) + timedelta(minutes=15 * i) for i in range(N)]
INFLOW = [1.0 + 3 * i % 7 for i in range(N)]
PUMPED = [2.0 + 5 * i % 11 for i in range(N)]
OUTLET = [400.0 + 2 * i for i in range(N)]
VALUES = {
    "inflow": INFLOW,
    "pumped": PUMPED,
    "outlet": OUTLET,
    "point": [p - 10 - 0.5 * a * a - 0.25 * b * b for p, a, b in zip(OUTLET, INFLOW, PUMPED, strict=True)],
    "spare": [50.0, 700.0, 700.0] + [300.0 + i for i in range(N - 3)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("network")
    kinds = {"inflow": "Flow", "pumped": "Flow"}
    tables = {
        "measurements": [(i, t, v, date(2024, 1, 2), "n") for i, s in enumerate(VALUES) for t, v in zip(TIMES, VALUES[s], strict=True)],
        "signals": [(i, f"T.{s}", "n") for i, s in enumerate(VALUES)],
        "tag_catalog": [(f"T.{s}", s, kinds.get(s, "Pressure"), None, "A" if s == "inflow" else None, None, "n") for s in VALUES] + [("T.dead", "dead", "Flow", "A", None, None, "n")],
        "areas": [("A", "A.net", "n"), ("B", "B.net", "n")],
        "stations": [("S", "A", 1, "outlet", ["pumped"], "n")],
        "points": [("P", "A", "point", None, None, "n")],
        "exclusions": [("flow", TIMES[2], TIMES[3], None, "invented"), ("Flow", TIMES[9], TIMES[8], None, "ends before it starts")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.INPUTS[name]).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_model_grid_has_one_fit(spark, folder):
    found = queries.model_grid(spark, folder).collect()
    assert [(r.point, r.station, r.regime, r.fit_name, r.features) for r in found] == [("P", "S", "NoFlow", "P-S-NoFlow", ["A.net", "pumped"])]


def test_aligned_series_hold_all_signals_and_balances(spark, folder):
    expected = [(s, t, v) for s, values in VALUES.items() for t, v in zip(TIMES, values, strict=True)]
    expected += [("A.net", t, v) for t, v in zip(TIMES, INFLOW, strict=True)] + [("B.net", t, 0.0) for t in TIMES]
    assert rows(queries.align_series(spark, folder), "signal", "ts", "value") == sorted(expected)


def test_every_row_but_the_first_changed(spark, folder):
    assert rows(queries.changed_rows(spark, folder), "fit_name", "ts") == [("P-S-NoFlow", t) for t in TIMES[1:]]


def test_fit_report_has_the_known_model(spark, folder):
    (r,) = queries.fit_report(spark, folder).collect()
    assert (r.fit_name, r.features, r.n, r.chosen) == ("P-S-NoFlow", "A.net,pumped", N - 1, True)
    assert r.intercept == pytest.approx(10) and r.rmse == pytest.approx(0, abs=1e-6) and r.r2 == pytest.approx(1)


def test_band_series_lists_every_line_of_the_chart(spark, folder):
    found = queries.band_series(spark, folder).collect()
    values = {(r.series, r.ts): r.value for r in found}
    assert len(found) == 4 * N and {s for s, _ in values} == {"measured", "predicted", "lower", "upper"}
    assert all(v == pytest.approx(VALUES["point"][TIMES.index(t)], abs=1e-6) for (_, t), v in values.items())


def test_validation_codes_and_balances(spark, folder):
    codes = {(r.signal, r.ts): r.code for r in jobs.validate_run(spark, folder).collect()}
    expected = {(s, t): 1 for s in VALUES for t in TIMES} | {("spare", t): c for t, c in zip(TIMES, (3, 2, 4), strict=False)}
    assert codes == expected
    assert rows(jobs.main_entry(spark, folder), "area", "ts", "value") == sorted([("A", t, v) for t, v in zip(TIMES, INFLOW, strict=True)] + [("B", t, 0.0) for t in TIMES])


def test_daily_volumes(spark, folder):
    # Two hours of the first date and one of the second; the dead meter leaves the area.
    found = {(r.area, r.day.day): r for r in queries.area_daily_volumes(spark, folder).collect()}
    assert {*found} == {("A", 1), ("A", 2), ("B", 1), ("B", 2)}
    for day, flows, good in ((1, INFLOW[:8], 6), (2, INFLOW[8:], 4)):
        a, b, n = found["A", day], found["B", day], len(flows)
        assert (a.inflow_m3, a.outflow_m3, a.net_m3, a.min_net) == (sum(flows) / 4, 0, sum(flows) / 4, min(flows))
        assert (a.n_expected, a.n_missing, a.n_good) == (2 * n, n, good)
        assert tuple(b)[3:] == (0, 0, 0, 0, 0, 0, 0)


def test_transfers_cancel_in_the_total_volume(spark):
    flow = spark.createDataFrame([("n", "t", TIMES[0], 8.0)], schemas.SERIES)
    catalog = spark.createDataFrame([("T.t", "t", "Flow", "A", "B", None, "n")], schemas.TAG_CATALOG)
    areas = spark.createDataFrame([("A", "a", "n"), ("B", "b", "n")], schemas.AREAS)
    codes = flow.selectExpr("network_id", "signal", "ts", "1 AS code")
    found = balance.daily_volumes(flow, codes, balance.flow_balance(flow, catalog, areas), catalog)
    assert rows(found, "area", "inflow_m3", "outflow_m3", "net_m3") == [("A", 0, 2, -2), ("B", 2, 0, 2)]


def test_alerts_coverage_and_errors(spark):
    key = "'n' network_id, 'P' point, make_timestamp_ntz(2024, 1, 1, h, 0, 0) ts"
    table = "VALUES (1, 9.0, 10.0), (2, 12.0, 10.0), (3, 14.5, 10.0), (4, NULL, 10.0), (5, 8.0, 10.0), (6, 5.0, NULL) AS t(h, measured, predicted)"
    preds = spark.sql(f"SELECT {key}, CAST(measured AS DOUBLE) measured, CAST(predicted AS DOUBLE) predicted FROM {table}")
    # The bounds are given in either order; values on a bound are inside.
    limits = spark.sql(f"SELECT {key}, CAST(predicted AS DOUBLE) predicted, 12.0D lower, 9.0D upper FROM {table} WHERE predicted IS NOT NULL")
    assert rows(band.band_alerts(preds, limits), "side", "excess") == [("high", 2.5), ("low", 1.0)]
    assert rows(band.band_coverage(preds, limits), "n", "n_low", "n_high", "share_inside") == [(4, 1, 1, 0.5)]
    (r,) = prediction.prediction_errors(preds).collect()
    assert (r.n, r.bias, r.mae, r.max_abs) == (5, -0.875, 2.375, 4.5) and r.rmse == pytest.approx((29.25 / 4) ** 0.5)


def test_topology_problems(spark):
    stations = spark.createDataFrame([("S", "A", 1, "p1", ["gone", "dead"], "n"), ("X", "nowhere", 2, "p1", [], "n")], schemas.STATIONS)
    points = spark.createDataFrame([("P", "A", "p1", None, None, "n"), ("Q", "B", "P1", "p1", 10.0, "n")], schemas.POINTS)
    catalog = spark.createDataFrame([(f"T.{s}", s, None, None, None, None, "n") for s in ("p1", "dead")], schemas.TAG_CATALOG)
    areas = spark.createDataFrame([("A", "a", "n"), ("B", "b", "n")], schemas.AREAS)
    raw = spark.createDataFrame([("n", "p1", TIMES[0], 1.0)], schemas.SERIES)
    found = topology.topology_check(stations, points, catalog, areas, raw).collect()
    assert {(r.object, r.name, r.signal, r.problem) for r in found} == {
        ("station", "X", None, "area_unknown"),
        ("point", "Q", None, "no_stations"),
        ("station", "S", "gone", "signal_not_catalogued"),
        ("point", "Q", "P1", "signal_not_catalogued"),
        ("station", "S", "dead", "signal_without_data"),
    }
    assert len(found) == 5


def test_approximate_reports(spark, folder):
    hour = datetime(2024, 1, 1, 22)
    assert rows(queries.approx_active_signals(spark, folder), "ts", "n_signals", "n_rows") == [(hour + timedelta(hours=i), 5, 20) for i in range(3)]
    found = {(r.signal, r.day.day): r for r in queries.approx_value_quantiles(spark, folder).collect()}
    assert found["outlet", 1].n == 8 and (found["outlet", 1].p05, found["outlet", 1].p95) == (400, 414)
    assert found["outlet", 1].p50 in (406, 408) and found["outlet", 2].p05 == 416
    found = {r.signal: r for r in queries.approx_density_summary(spark, folder).collect()}
    assert tuple(found["outlet"])[2:] == (3, 4, 4, 4) and tuple(found["dead"])[2:] == (3, 0, 0, 0)


def test_approximate_band_lies_next_to_the_exact_one(spark):
    factors = [i / 100 for i in range(101)]
    known = spark.createDataFrame([("n", "P", 0, 5.0, f) for f in factors], "network_id string, point string, class_id int, predicted double, factor double")
    (r,) = band.approx_band_parameters(known).collect()
    assert r.avg_prediction == 5 and r.avg_factor == pytest.approx(0.5) and r.p95 == pytest.approx(0.95, abs=0.011) and r.p5 == pytest.approx(0.05, abs=0.011)


def test_density_from_distinct_counts(spark):
    """The box plot of 1, 2, 2, 3 and 30 readings an hour."""
    times = [datetime(2024, 1, 1, h, m) for h, n in enumerate((1, 2, 2, 3, 30)) for m in range(n)]
    raw = spark.createDataFrame([("n", "s", t, 1.0) for t in times], schemas.SERIES)
    catalog = spark.createDataFrame([("T", "s", None, None, None, None, "n")], schemas.TAG_CATALOG)
    (r,) = coverage.density_summary(raw, catalog, target=3).collect()
    assert tuple(r)[2:] == (5, 2, 2, 3, 1, 3, 1, 3)
