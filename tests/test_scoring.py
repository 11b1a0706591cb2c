"""Learned pressure models against a direct computation that fits every lesson from scratch."""

import numpy as np
import pandas as pd
import pytest

from pumpline.operators import learning, regression
from pumpline.plans import scoring
from pumpline.plans.stages import NetworkRun


class Direct:
    """One network's aligned values and codes as tables of bins by signals."""

    def __init__(self, values, codes, grid):
        self.values = values.groupby(["ts", "signal"])["value"].first().unstack().sort_index()
        self.complete = self.values.dropna().index
        nulls = values[values.value.isna()].ts.unique()
        self.complete = self.complete.difference(pd.DatetimeIndex(nulls))
        self.codes = codes.pivot(index="ts", columns="signal", values="code").reindex(self.values.index)
        self.grid = grid.sort_values("station_order")

    def coded(self, signals, at):
        """Codes of the signals that have any; balances have none."""
        return self.codes.loc[at, [s for s in signals if s in self.codes]]

    def fit(self, f, taught):
        """Coefficients, intercept and error of one candidate, or nothing."""
        needed = [*f.features, f.station_pressure, f.point_pressure]
        if not {*needed, *([f.flow_signal] if f.regime != "NoFlow" else [])} <= {*self.values}:
            return None
        rows = self.values.loc[taught]

        def changed(rows):
            step = rows[needed].diff()
            return (step.abs() > 1e-9).all(axis=1) & step.notna().all(axis=1)

        if f.regime == "Flow":
            rows = rows[changed(rows) & (rows[f.flow_signal] > f.min_flow)]
        elif f.regime == "ZeroFlow":
            rows = rows[rows[f.flow_signal] < f.min_flow]
            rows = rows[changed(rows)]
        else:
            rows = rows[changed(rows)]
        rows = rows[(self.coded(needed, rows.index) == 1).all(axis=1)]
        if len(rows) < len(f.features) + 2:
            return None
        x, y = rows[list(f.features)].to_numpy() ** 2, (rows[f.station_pressure] - rows[f.point_pressure]).to_numpy()
        scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
        coef = np.linalg.lstsq((x - x.mean(axis=0)) / scale, y - y.mean(), rcond=1e-10)[0] / scale
        return coef, y.mean() - coef @ x.mean(axis=0), np.mean((y - y.mean() - (x - x.mean(axis=0)) @ coef) ** 2)

    def winners(self, taught):
        found = {}
        for f in self.grid.itertuples():
            solution = self.fit(f, taught)
            key = f.point, f.regime
            if solution and (key not in found or solution[2] < found[key][1][2] * (1 - 1e-9)):
                found[key] = f, solution
        return found

    def predict(self, point, at, winners):
        """Per bin: measured, code, prediction, and whether all signals of the fit are good or usable."""
        p = self.grid[self.grid.point == point].iloc[0]
        v, none = self.values.loc[at], pd.Series(np.nan, at)
        out = pd.DataFrame({"measured": v.get(p.point_pressure, none), "code": self.codes.loc[at].get(p.point_pressure, none)}, index=at)
        out = out.assign(predicted=np.nan, good=False, usable=False)
        flow = none if pd.isna(p.flow_signal) else v.get(p.flow_signal, none)
        parts = {"NoFlow": at} if pd.isna(p.flow_signal) else {"ZeroFlow": at[flow < p.min_flow], "Flow": at[flow.notna() & ~(flow < p.min_flow)]}
        for regime, rows in parts.items():
            if (point, regime) in winners:
                f, (coef, intercept, _) = winners[point, regime]
                out.loc[rows, "predicted"] = v.loc[rows, f.station_pressure] - intercept - v.loc[rows, list(f.features)].to_numpy(float) ** 2 @ coef
                base = self.coded([*f.features, f.station_pressure], rows)
                out.loc[rows, "good"] = (base == 1).all(axis=1) & (out.code[rows] == 1)
                out.loc[rows, "usable"] = ~base.isin([2, 3, 6]).any(axis=1)
        return out.rename_axis("ts").reset_index()

    def band(self, known):
        """Class means of predictions and the factors of both bounds."""
        known = known[(known.code == 1) & known.predicted.notna() & (known.predicted != 0)].sort_values(["predicted", "ts"])
        factor = ((known.predicted - known.measured) / known.predicted).to_numpy()
        parts = np.arange(len(known)) // max(1, int(np.ceil(len(known) / 5)))
        mean = [known.predicted.to_numpy()[parts == c].mean() for c in np.unique(parts)]
        return mean, *([np.percentile(factor[parts == c], q) for c in np.unique(parts)] for q in (95, 5))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    run = NetworkRun(spark, folder)
    aligned, codes, grid = run.aligned.toPandas(), run.codes.toPandas(), run.grid.toPandas()
    return folder, {n: Direct(g, codes[codes.network_id == n], grid[grid.network_id == n]) for n, g in aligned.groupby("network_id")}


def bounds(band, predicted):
    mean, high, low = band
    return [predicted - predicted * np.interp(predicted, mean, f) for f in (high, low)] if mean else [predicted * np.nan] * 2


def side(row):
    if np.isnan(row.lower) or np.isnan(row.measured):
        return None
    low, high = sorted((row.lower, row.upper))
    return "low" if row.measured < low else "high" if row.measured > high else "inside"


def test_newest_days_are_scored_with_models_of_earlier_ones(spark, case):
    folder, networks = case
    scored = scoring.score_run(spark, folder).toPandas()
    n = 0
    for name, d in networks.items():
        first = d.values.index.max().normalize() - pd.Timedelta(days=6)
        taught, new = d.complete[d.complete < first], d.complete[d.complete >= first]
        winners = d.winners(taught)
        for point in d.grid.point.unique():
            found = scored[(scored.network_id == name) & (scored.point == point)].sort_values("ts").reset_index(drop=True)
            assert list(found.ts) == list(new)
            expected = d.predict(point, new, winners)
            expected["lower"], expected["upper"] = bounds(d.band(d.predict(point, taught, winners)), expected.predicted.to_numpy())
            for column in ("measured", "predicted", "lower", "upper"):
                assert np.allclose(found[column].astype(float), expected[column].astype(float), rtol=1e-6, atol=1e-6, equal_nan=True), (name, point, column)
            assert (found.side.where(found.side.notna(), None) == expected.apply(side, axis=1)).sum() + found.side.isna().sum() == len(new)
            n += found.predicted.notna().sum()
    assert n


def test_good_pressures_stay_and_others_give_way_to_predictions(spark, case):
    folder, networks = case
    repaired = scoring.pressure_repair(spark, folder).toPandas()
    for name, d in networks.items():
        winners = d.winners(d.complete)
        for point in d.grid.point.unique():
            found = repaired[(repaired.network_id == name) & (repaired.point == point)].sort_values("ts").reset_index(drop=True)
            expected = d.predict(point, d.values.index, winners)
            expected["predicted"] = expected.predicted.where(expected.usable)
            expected["value"] = expected.measured.where(expected.code == 1, expected.predicted)
            assert (found.code == expected.code.fillna(7)).all()
            for column in ("measured", "predicted", "value"):
                assert np.allclose(found[column].astype(float), expected[column].astype(float), rtol=1e-6, atol=1e-6, equal_nan=True), (name, point, column)
            assert (found.source == np.where(expected.code == 1, "measured", np.where(expected.value.isna(), "none", "predicted"))).all()


def test_each_week_is_tested_as_if_fitted_from_scratch(spark, case):
    folder, networks = case
    found = scoring.backtest_run(spark, folder).toPandas().set_index(["network_id", "point", "week_start"])
    expected = {}
    for name, d in networks.items():
        start = d.values.index.min().normalize()
        week = (d.complete - start).days // 7
        for w in range(1, (d.values.index.max() - start).days // 7 + 1):
            winners = d.winners(d.complete[week < w])
            for point in d.grid.point.unique():
                rows = d.predict(point, d.complete[week == w], winners)
                rows = rows[rows.good & rows.predicted.notna()].copy()
                if not len(rows):
                    continue
                rows["lower"], rows["upper"] = bounds(d.band(d.predict(point, d.complete[week < w], winners)), rows.predicted.to_numpy())
                sides, error = rows.apply(side, axis=1), rows.predicted - rows.measured
                inside = (sides == "inside").mean() if sides.notna().any() else np.nan
                expected[name, point, (start + pd.Timedelta(weeks=w)).date()] = [len(rows), error.mean(), error.abs().mean(), (error**2).mean() ** 0.5, inside]
    assert {*found.index} == {*expected} and expected
    for key, row in expected.items():
        assert np.allclose(found.loc[key].astype(float), row, rtol=1e-6, atol=1e-6, equal_nan=True), key


def test_scoring_fits_nothing(spark, data_root, tmp_path, monkeypatch):
    """Stored models with another intercept shift all predictions by as much."""
    run = NetworkRun(spark, f"{data_root}/sf0.001")
    bins = scoring.newest_days(run.bins)
    scoring.learn(run, bins, str(tmp_path / "a"))
    models = spark.read.parquet(str(tmp_path / "a/models"))
    models.selectExpr("* except(intercept)", "intercept + 5 as intercept").write.parquet(str(tmp_path / "b/models"))
    spark.read.parquet(str(tmp_path / "a/band_parameters")).write.partitionBy("network_id", "point").parquet(str(tmp_path / "b/band_parameters"))

    def refuse(*_):
        raise AssertionError("fitted")

    monkeypatch.setattr(regression, "moments", refuse)
    monkeypatch.setattr(learning, "learn_band", refuse)
    key = ["network_id", "point", "ts"]
    a, b = (scoring.score(run, bins.where("period = 1 AND complete"), str(tmp_path / d)).where("predicted IS NOT NULL").toPandas().set_index(key) for d in "ab")
    assert len(a) and np.allclose(a.predicted - b.predicted.reindex(a.index), 5)


def test_merged_moments_equal_those_of_all_rows():
    x = np.random.default_rng(1).normal(5, 3, (50, 4))
    total = None
    for part in (x[:1], x[1:20], x[20:]):
        total = learning._merge(total, (len(part), part.mean(axis=0), np.cov(part.T, bias=True) if len(part) > 1 else np.zeros((4, 4))))
    assert total[0] == 50 and np.allclose(total[1], x.mean(axis=0)) and np.allclose(total[2], np.cov(x.T, bias=True))
