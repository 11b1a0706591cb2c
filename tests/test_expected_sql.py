"""Each job with an expected-result SQL statement returns the same rows as DuckDB running it."""

import pytest

from pumpline import queries
from pumpline.operators import balance, coverage, ingest, quality, timeline
from pumpline.sources import catalog

from .frames import assert_same_rows, duckdb_result

CASES = [
    ("dimension_join", queries.dimension_join, ingest.DIMENSION_JOIN_SQL),
    ("tag_filter", queries.tag_filter, ingest.TAG_FILTER_SQL),
    ("tag_rename", queries.tag_rename, ingest.TAG_RENAME_SQL),
    ("pivot_mean", queries.pivot_mean, ingest.PIVOT_MEAN_SQL),
    ("missing_signals", queries.missing_signals, ingest.MISSING_SIGNALS_SQL),
    ("uncatalogued_tags", queries.uncatalogued_tags, ingest.UNCATALOGUED_TAGS_SQL),
    ("duplicate_readings", queries.duplicate_readings, ingest.DUPLICATE_READINGS_SQL),
    ("late_readings", queries.late_readings, ingest.LATE_READINGS_SQL),
    ("catalog_scan", queries.catalog_scan, catalog.CATALOG_SCAN_SQL),
    ("exclusion_scan", queries.exclusion_scan, catalog.EXCLUSION_SCAN_SQL),
    ("hourly_counts", queries.hourly_counts, coverage.HOURLY_COUNTS_SQL),
    ("availability_timeline", queries.availability_timeline, coverage.AVAILABILITY_TIMELINE_SQL),
    ("coverage_daily", queries.coverage_daily, coverage.COVERAGE_DAILY_SQL),
    ("density_summary", queries.density_summary, coverage.DENSITY_SUMMARY_SQL),
    ("data_gaps", queries.data_gaps, coverage.DATA_GAPS_SQL),
    ("resample_mean", queries.resample_mean, timeline.RESAMPLE_MEAN_SQL),
    ("area_net_consumption", queries.area_net_consumption, balance.AREA_NET_CONSUMPTION_SQL),
    ("stuck_episodes", queries.stuck_episodes, quality.STUCK_EPISODES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_root, scale, name, job, sql):
    folder = f"{data_root}/{scale}"
    actual = job(spark, folder).toPandas()
    expected = duckdb_result(folder, sql)
    expected = expected[list(actual.columns)] if set(actual.columns) == set(expected.columns) else expected
    assert_same_rows(actual, expected)
