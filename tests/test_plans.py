"""Physical plans: filters reach the scan, one shuffle de-duplicates and averages, windows over
readings are split by time block, and the only Python on executors is the per-fit solve."""

from pumpline import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _main_line(plan: str) -> str:
    """The plan without the subtrees of broadcast dimension tables."""
    kept, skip_deeper_than = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_deeper_than is not None and depth > skip_deeper_than:
            continue
        skip_deeper_than = depth if "BroadcastExchange" in line else None
        kept.append(line)
    return "\n".join(kept)


def test_raw_series_needs_one_shuffle(spark, data_root):
    plan = _main_line(_plan(queries.pivot_mean(spark, f"{data_root}/sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "FileScan parquet [signal_id" in plan


def test_reading_windows_are_split_by_block(spark, data_root):
    plan = _plan(queries.data_gaps(spark, f"{data_root}/sf0.001"))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_block" in line for line in windows if "network_id" in line and "signal" in line)


def test_no_row_at_a_time_python(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (queries.fit_ols, queries.resampled_series, queries.quality_codes, queries.band_limits):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
