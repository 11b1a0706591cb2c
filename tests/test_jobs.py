"""Stage jobs: reruns, restarts and rebuilds give the same tables."""

import pytest

from pumpline.plans import jobs

from .frames import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_prepare_is_repeatable_and_rebuildable(spark, folder, tmp_path):
    out = str(tmp_path / "prep")
    first = jobs.prepare(spark, folder, out).toPandas()
    second = jobs.prepare(spark, folder, out).toPandas()
    assert_same_rows(second, first)
    rebuilt = jobs.prepare_from_raw(spark, folder, f"{out}/raw_series", str(tmp_path / "rebuilt")).toPandas()
    assert_same_rows(rebuilt, first)


def test_full_refresh_equals_stagewise_model(spark, folder):
    from pumpline import queries

    refreshed = jobs.full_refresh(spark, folder).toPandas()
    direct = queries.prediction_table(spark, folder).toPandas()
    assert_same_rows(refreshed, direct, atol=1e-6)
