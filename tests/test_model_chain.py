"""The modelling chain against a direct pandas computation on the same aligned series: complete
rows, training rows per regime, least squares, winners and predictions."""

import numpy as np
import pandas as pd
import pytest

from pumpline.plans.stages import NetworkRun


def _changed(frame: pd.DataFrame, cols) -> pd.Series:
    diff = frame[cols].diff().abs()
    return (diff > 1e-9).all(axis=1) & diff.notna().all(axis=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def run(spark, data_root, request):
    return NetworkRun(spark, f"{data_root}/{request.param}")


def test_model_chain_matches_pandas(run):
    aligned = run.aligned.toPandas()
    wide = {
        net: g.pivot_table(index="ts", columns="signal", values="value", aggfunc="first", dropna=False).sort_index()
        for net, g in aligned.groupby("network_id")
    }
    complete = {net: w.dropna() for net, w in wide.items()}
    got_cases = run.snapshots.select("network_id", "ts").toPandas()
    assert len(got_cases) == sum(len(c) for c in complete.values())

    grid = run.grid.toPandas()
    solutions = run.solutions.toPandas().set_index(["network_id", "fit_name"])
    training = run.training.select("network_id", "fit_name", "ts").toPandas()
    got_rows = training.groupby(["network_id", "fit_name"]).size().to_dict()

    expected_mse = {}
    for fit in grid.itertuples():
        rows = complete[fit.network_id]
        names = list(fit.features)
        needed = names + [fit.station_pressure, fit.point_pressure]
        if fit.regime != "NoFlow":
            needed = needed + [fit.flow_signal]
        if not set(needed) <= set(rows.columns):
            assert got_rows.get((fit.network_id, fit.fit_name), 0) == 0
            continue
        test_cols = names + [fit.station_pressure, fit.point_pressure]
        if fit.regime == "Flow":
            keep = rows[_changed(rows, test_cols) & (rows[fit.flow_signal] > fit.min_flow)]
        elif fit.regime == "ZeroFlow":
            below = rows[rows[fit.flow_signal] < fit.min_flow]
            keep = below[_changed(below, test_cols)]
        else:
            keep = rows[_changed(rows, test_cols)]
        assert got_rows.get((fit.network_id, fit.fit_name), 0) == len(keep), fit.fit_name
        sol = solutions.loc[(fit.network_id, fit.fit_name)]
        if len(keep) == 0:
            assert sol["n"] == 0
            continue
        x = keep[names].to_numpy() ** 2
        y = (keep[fit.station_pressure] - keep[fit.point_pressure]).to_numpy()
        sd = x.std(axis=0)
        scale = np.where(sd > 0, sd, 1.0)
        z = (x - x.mean(axis=0)) / scale
        beta = np.linalg.lstsq(z, y - y.mean(), rcond=1e-10)[0] if z.shape[1] else np.zeros(0)
        coef = beta / scale
        intercept = y.mean() - coef @ x.mean(axis=0)
        assert sol["n"] == len(keep)
        assert np.allclose(sol["coefficients"], coef, rtol=1e-6, atol=1e-9), fit.fit_name
        assert sol["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-6)
        expected_mse[(fit.network_id, fit.fit_name)] = float(np.mean((y - intercept - x @ coef) ** 2))

    metrics = run.metrics.toPandas().set_index(["network_id", "fit_name"])
    for key, mse in expected_mse.items():
        assert metrics.loc[key, "mse"] == pytest.approx(mse, rel=1e-6, abs=1e-9)

    preds = run.predictions.toPandas()
    best = run.best.toPandas().set_index(["network_id", "point", "regime"])
    fits = grid.set_index(["network_id", "fit_name"])
    checked = 0
    for row in preds.sample(n=min(300, len(preds)), random_state=1).itertuples():
        snap = complete[row.network_id].loc[row.ts]
        point = grid[(grid.network_id == row.network_id) & (grid.point == row.point)].iloc[0]
        if point.flow_signal is None or pd.isna(point.flow_signal):
            regime = "NoFlow"
        elif point.flow_signal in snap and snap[point.flow_signal] < point.min_flow:
            regime = "ZeroFlow"
        else:
            regime = "Flow"
        assert row.regime == regime
        if (row.network_id, row.point, regime) not in best.index:
            assert pd.isna(row.predicted)
            continue
        name = best.loc[(row.network_id, row.point, regime), "fit_name"]
        fit = fits.loc[(row.network_id, name)]
        sol = solutions.loc[(row.network_id, name)]
        drop = sol["intercept"] + float(np.dot(sol["coefficients"], snap[list(fit.features)].to_numpy() ** 2))
        assert row.predicted == pytest.approx(snap[fit.station_pressure] - drop, rel=1e-9, abs=1e-6)
        assert row.measured == pytest.approx(snap[point.point_pressure])
        checked += 1
    assert checked > 0


def test_band_matches_pandas(run):
    preds = run.predictions.toPandas()
    limits = run.limits.toPandas().set_index(["network_id", "point", "ts"])
    params_got = run.band_parameters.toPandas().set_index(["network_id", "point", "class_id"])
    checked = 0
    for (net, point), g in preds[preds.predicted.notna()].groupby(["network_id", "point"]):
        g = g.copy()
        g["factor"] = np.where(
            (g.predicted != 0) & g.measured.notna(), (g.predicted - g.measured) / g.predicted.where(g.predicted != 0), np.nan
        )
        f = g[g.factor.notna()].sort_values(["predicted", "ts"]).reset_index(drop=True)
        if len(f) == 0:
            continue
        size = int(np.ceil(len(f) / 5))
        f["class_id"] = f.index // size
        params = f.groupby("class_id").agg(
            avg_prediction=("predicted", "mean"),
            avg_factor=("factor", "mean"),
            p95=("factor", lambda v: np.percentile(v, 95)),
            p5=("factor", lambda v: np.percentile(v, 5)),
        )
        params["spread_low"] = params.p95 - params.avg_factor
        params["spread_high"] = params.p5 - params.avg_factor
        for cid, p in params.iterrows():
            got = params_got.loc[(net, point, cid)]
            assert got["avg_factor"] == pytest.approx(p.avg_factor, abs=1e-12)
            assert got["spread_low"] == pytest.approx(p.spread_low, abs=1e-12)
        data = g[["ts", "predicted"]].assign(value=g.predicted, is_class=0, class_id=-1)
        cls = params.reset_index().assign(value=lambda d: d.avg_prediction, is_class=1, ts=pd.NaT)
        merged = pd.concat([data, cls], ignore_index=True).sort_values(
            ["value", "is_class", "ts", "class_id"], na_position="last"
        ).reset_index(drop=True)
        merged["pos"] = np.arange(1, len(merged) + 1)
        anchors = merged[merged.is_class == 1]
        for col in ("avg_factor", "spread_low", "spread_high"):
            merged[col] = np.interp(merged.pos, anchors.pos, anchors[col])
        for row in merged[merged.is_class == 0].itertuples():
            got = limits.loc[(net, point, row.ts)]
            low = row.predicted * (row.avg_factor + row.spread_low)
            high = row.predicted * (row.avg_factor + row.spread_high)
            assert got["limit_low"] == pytest.approx(low, rel=1e-9, abs=1e-9)
            assert got["limit_high"] == pytest.approx(high, rel=1e-9, abs=1e-9)
            checked += 1
    assert checked > 0
