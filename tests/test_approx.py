"""Approximate reports against exact counts and ranks computed by DuckDB."""

import math

import pytest

from attrition.plans import traffic
from tests.support import duckdb_views, tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    folder = tables(request.param)
    return folder, duckdb_views(folder)


def test_distinct_customers_within_five_percent(spark, scale):
    folder, con = scale
    exact = {
        str(day): (n_customers, n_rows)
        for day, n_customers, n_rows in con.execute(
            "SELECT CAST(ts AS DATE), count(DISTINCT customerID), count(*) FROM request_log GROUP BY 1"
        ).fetchall()
    }
    got = {str(r["day"]): (r["n_customers"], r["n_rows"]) for r in
           traffic.approx_distinct_customers_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, (estimate, rows) in got.items():
        assert rows == exact[day][1]
        assert abs(estimate - exact[day][0]) <= 0.05 * exact[day][0]


def test_quartiles_within_one_percent_of_rank(spark, scale):
    folder, con = scale
    values = {}
    for day, feature, x in con.execute(
        "SELECT CAST(ts AS DATE), 'MonthlyCharges', MonthlyCharges FROM request_log "
        "WHERE MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges) "
        "UNION ALL SELECT CAST(ts AS DATE), 'tenure', CAST(tenure AS DOUBLE) FROM request_log WHERE tenure IS NOT NULL"
    ).fetchall():
        values.setdefault((str(day), feature), []).append(x)
    rows = traffic.approx_feature_quantiles(spark, folder).collect()
    assert {(str(r["day"]), r["feature"]) for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[(str(r["day"]), r["feature"])])
        n = len(xs)
        assert r["n"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            target = math.ceil(p * n)
            lo = sum(1 for x in xs if x < q) + 1
            hi = sum(1 for x in xs if x <= q)
            # Some rank the value holds lies within 1% of n of the exact rank.
            assert q in xs and lo - 0.01 * n <= target <= hi + 0.01 * n
