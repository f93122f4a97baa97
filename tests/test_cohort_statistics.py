"""Exact percentiles of groups of any size. All amounts are made up for the test."""

import numpy as np
import pytest

from funnel_kpi.operators.cohorts import group_statistics


def test_percentiles_of_a_group_with_most_rows(spark):
    rng = np.random.default_rng(8)
    groups = {
        "busy": np.concatenate([rng.lognormal(7, 2, 9000).round(2), -rng.lognormal(3, 1, 900), np.zeros(200)]),
        None: np.array([5.0, 5.0, -1.0, 1e300]),
        "one": np.array([0.25]),
    }
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs]
    rows += [("busy", None)] * 50 + [("empty", None)] * 2
    df = spark.createDataFrame(rows, "g string, v double")
    shares = {"low": 0.07, "med": 0.5, "high": 0.9}
    got = {r.g: r for r in group_statistics(df, ["g"], ["v"], shares).collect()}
    assert got.keys() == {*groups, "empty"}
    for g, vs in groups.items():
        assert (got[g].rows, got[g].n_v) == (len(vs) + 50 * (g == "busy"), len(vs))
        assert got[g].avg_v == pytest.approx(vs.mean())
        for name, share in shares.items():
            assert got[g][f"{name}_v"] == pytest.approx(np.quantile(vs, share))
    assert tuple(got["empty"]) == ("empty", 2, None, None, None, None, 0)
