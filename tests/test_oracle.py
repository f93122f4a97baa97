"""Every report agrees with its stated SQL, run in DuckDB over the same input tables."""

import os

import pytest

from funnel_kpi.plans import jobs
from funnel_kpi.plans.sql import oracle_queries
from tests.compare import compare_rows, duckdb_result

# Jobs whose function name differs from the report name.
JOB_FUNCTIONS = {
    "latest_snapshot": jobs.latest_snapshot_rows,
    "scenario_rates": jobs.scenario_rates_by_source,
}

SQL = oracle_queries()


def _dirs(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, data_root, name):
    fn = JOB_FUNCTIONS.get(name) or getattr(jobs, name)
    for data_dir in _dirs(data_root):
        df = fn(spark, data_dir)
        rows = [tuple(r) for r in df.collect()]
        cols, expected = duckdb_result(data_dir, SQL[name])
        problems = compare_rows(df.columns, rows, cols, expected)
        assert not problems, f"{name} on {data_dir}:\n" + "\n".join(problems)
