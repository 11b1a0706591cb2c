"""Small cases of the catalog, quality and completeness reports, with results worked out by hand."""

from datetime import datetime, timedelta

from pumpline import schemas
from pumpline.operators import balance, quality, timeline, training
from pumpline.sources import catalog

CODES = "network_id string, signal string, ts timestamp_ntz, code int"
WINDOWS = "kind string, start_ts timestamp_ntz, end_ts timestamp_ntz, network_id string, note string"


def _ts(minutes):
    return datetime(2024, 1, 1) + timedelta(minutes=minutes)


def _series(spark, **signals):
    rows = [("n1", s, _ts(15 * i), v) for s, values in signals.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.SERIES)


def _codes(spark, **signals):
    rows = [("n1", s, _ts(15 * i), c) for s, codes in signals.items() for i, c in enumerate(codes)]
    return spark.createDataFrame(rows, CODES)


def test_maintenance_windows_get_their_own_code(spark):
    tags = spark.createDataFrame(
        [
            ("t1", "p", " pressure", None, None, None, "n1"),
            ("t2", "q", "Flow", None, None, None, "n1"),
            ("t3", "x", "Pressure", None, None, None, "n1"),
            ("t3", "x", "Flow", None, None, None, "n1"),
            ("t4", "u", None, None, None, None, "n1"),
        ],
        schemas.TAG_CATALOG,
    )
    windows = spark.createDataFrame(
        [
            ("PRESSURE ", _ts(15), _ts(30), "n1", None),
            ("pressure", _ts(10), _ts(30), None, None),
            ("Pressure", _ts(45), None, "n2", None),
            ("flow", _ts(45), _ts(15), None, None),
            ("flow", _ts(60), None, None, None),
        ],
        WINDOWS,
    )
    codes = _codes(spark, p=[1, 2, 7, 4, 1], q=[1, 1, 1, 1, 4], x=[1] * 5, u=[1] * 5)
    out = quality.exclusion_codes(codes, tags, windows).orderBy("ts").toPandas().groupby("signal")["code"].apply(list).to_dict()
    assert out == {"p": [1, 6, 7, 4, 1], "q": [1, 1, 1, 1, 6], "x": [1] * 5, "u": [1] * 5}


def test_catalog_problems_are_listed_once(spark):
    tags = spark.createDataFrame(
        [
            ("t1", "a", "Flow", None, "north", None, "n1"),
            ("t2", "a", "Flow", None, "north", "linear", "n1"),
            ("t3", "b", "Flow", None, "south", "Linear", "n1"),
            ("t4", "c", "Pressure", None, None, None, "n1"),
            ("t4", "c", "Level", None, None, None, "n1"),
            ("t5", "d", "Flow", "north", None, "spline", "n1"),
            ("t5", "d", "Flow", "north", None, "spline", "n1"),
            ("t6", "e", "Flow", "north", None, "backfill", "n1"),
            ("t7", "e", "Flow", None, None, "backfill", "n1"),
        ],
        schemas.TAG_CATALOG,
    )
    areas = spark.createDataFrame([("north", "north_net", "n1"), ("south", "south_net", "n2")], schemas.AREAS)
    out = [tuple(r) for r in catalog.catalog_check(tags, areas).select("signal", "problem", "value").collect()]
    assert sorted(out) == [
        ("b", "area_unknown", "south"),
        ("b", "method_unknown", "Linear"),
        ("c", "signal_conflict", "kind"),
        ("c", "tag_conflict", "t4"),
        ("d", "method_unknown", "spline"),
        ("e", "signal_conflict", "source_area"),
    ]


def test_unused_signals_decide_completeness_but_are_not_carried(spark):
    aligned = _series(spark, a=[1.0, 2.0, 3.0], b=[1.0, None, 1.0])
    used = spark.createDataFrame([("n1", "a"), ("n1", "spare")], "network_id string, signal string")
    rows = balance.complete_snapshots(aligned, used).orderBy("ts").collect()
    assert [(r["ts"], r["vals"]) for r in rows] == [(_ts(0), {"a": 1.0}), (_ts(30), {"a": 3.0})]
    assert sorted(r["ts"] for r in balance.complete_cases(aligned).collect()) == [_ts(0), _ts(30)]
    assert [r["ts"] for r in balance.complete_cases(aligned, start=_ts(0)).collect()] == [_ts(30)]


def test_time_range_leaves_out_both_ends(spark):
    out = timeline.time_range(_series(spark, a=[1.0, None, 3.0]), _ts(0), _ts(30)).collect()
    assert [(r["ts"], r["value"]) for r in out] == [(_ts(15), None)]


def test_range_and_constant_flags(spark):
    series = _series(spark, p=[100.0, 600.0, 600.5, 99.5, None, 99.5, 99.5])
    kinds = spark.createDataFrame([("n1", "p", "Pressure")], "network_id string, signal string, kind string")
    flags = quality.range_flags(series, kinds).orderBy("ts").collect()
    assert [(r["ts"], r["code"]) for r in flags] == [(_ts(30), 2), (_ts(45), 3), (_ts(75), 3), (_ts(90), 3)]
    assert [r["ts"] for r in quality.constant_flags(series).collect()] == [_ts(90)]


def test_daily_summary_and_health(spark):
    codes = _codes(spark, a=[1, 4, 7, 2])
    day = quality.quality_daily_summary(codes).first()
    assert tuple(day)[3:] == (4, 1, 1, 0, 1, 1)
    raw = _series(spark, a=[1.0, 1.0], b=[5.0])
    health = {r["signal"]: r for r in quality.signal_health(raw, codes).collect()}
    assert tuple(health["a"])[2:7] == (2, 4, 0.25, 0.25, 0.25)
    assert (health["a"]["first_ts"], health["a"]["last_ts"]) == (_ts(0), _ts(15))
    assert tuple(health["b"])[2:7] == (1, 0, None, None, None)


def test_flow_at_the_minimum_has_no_regime(spark):
    snapshots = spark.createDataFrame(
        [("n1", _ts(15 * i), {"q": q}) for i, q in enumerate([9.0, 10.0, 11.0])],
        "network_id string, ts timestamp_ntz, vals map<string, double>",
    )
    points = spark.createDataFrame(
        [("n1", "pt", "q", 10.0), ("n1", "no_meter", None, 10.0), ("n1", "no_minimum", "q", None)],
        "network_id string, point string, flow_signal string, min_flow double",
    )
    out = training.regime_filter(snapshots, points).orderBy("ts").collect()
    assert [(r["point"], r["flow"], r["regime"]) for r in out] == [("pt", 9.0, "ZeroFlow"), ("pt", 11.0, "Flow")]
