"""The trial of fill methods against a direct computation, reading by reading."""

import numpy as np
import pandas as pd
from pumpline.functions import stats

METHODS = ["linear", "time", "ffill", "bfill", "nearest"]


def _fill(method, p, t, before, after):
    (p0, t0, v0), (p1, t1, v1) = before, after
    return {
        "linear": v0 + (v1 - v0) * (p - p0) / (p1 - p0), "time": v0 + (v1 - v0) * ((t - t0) / (t1 - t0)),
        "ffill": v0, "bfill": v1, "nearest": v0 if t - t0 <= t1 - t else v1,
    }[method]


def test_medians_move_only_the_values_around_the_middle(spark):
    values = {"even": [0.0, 0.0, 3.0, 8.0], "odd": [5.0, 1.0, 700.0], "zeros": [0.0] * 5, "one": [2.5], "apart": [0.001, 900.0]}
    rows = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double")
    found = stats.medians_of_sizes(rows, ["g"], "v")
    assert {r["g"]: (r["n"], r["median"]) for r in found.collect()} == {g: (len(vs), float(np.median(vs))) for g, vs in values.items()}
    assert "SortMergeJoin" not in found._jdf.queryExecution().sparkPlan().toString()
