"""Each query against its plain-SQL statement, run by DuckDB over the same tables."""

import pytest
from comparison import diff, duck
from conftest import data_dir
from jobs import JOBS

from dealgrid.operators.statements import statement_names, statement_sql

# These estimate their statement's exact figures and are checked against a tolerance instead.
ESTIMATES = {"stage_crosstab_approx", "funnel_totals_approx", "pipeline_velocity"}
NAMES = [n for n in statement_names() if n not in ESTIMATES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_velocity_quantiles_within_rank_error(spark, folder):
    """The sketch's quantiles may be off by 1/accuracy in rank; counts and means are exact."""
    from dealgrid.operators.velocity import QUANTILE_ACCURACY

    con = duck(data_dir(folder))
    exact = con.execute(statement_sql("pipeline_velocity")).fetchall()
    got = {(r.pipeline_id, r.outcome): r for r in JOBS["pipeline_velocity"](spark, data_dir(folder)).collect()}
    assert len(got) == len(exact)
    for pipeline_id, label, outcome, count, median, p90, mean in exact:
        row = got[(pipeline_id, outcome)]
        assert (row.deal_count, row.pipeline_label) == (count, label)
        assert abs(row.mean_days - mean) < 1e-9
        for q, value, true in ((0.5, row.median_days, median), (0.9, row.p90_days, p90)):
            days = sorted(d[0] for d in con.execute(
                "SELECT (CAST(CloseDate AS DATE) - CAST(CreatedAtUTC AS DATE)) FROM crm_deals WHERE "
                "rtrim(Pipeline) = ? AND CloseDate IS NOT NULL AND DealName NOT LIKE '%TEST%' "
                "AND DealName NOT LIKE '%Big Daddy%' AND DealName NOT LIKE '%Bizops Testing%' AND "
                + ("IsClosedWon = 1" if outcome == "won" else "IsClosedLost = 1 AND IsClosedWon = 0"),
                [pipeline_id]).fetchall())
            slack = max(1, int(len(days) / QUANTILE_ACCURACY) + 1)
            rank = days.index(value)
            assert abs(rank - days.index(true)) <= slack + days.count(true), (q, value, true)


@pytest.fixture(scope="module")
def connections():
    return {name: duck(data_dir(name)) for name in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, connections, name, folder):
    result = JOBS[name](spark, data_dir(folder))
    assert diff(result, connections[folder], statement_sql(name)) is None


_DUCK_TYPES = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DATE": "date",
               "TIMESTAMP": "timestamp_ntz", "FLOAT": "float", "DOUBLE": "double", "BOOLEAN": "boolean"}


def _spark_name(duck_type) -> str:
    text = str(duck_type)
    if text.startswith("DECIMAL"):
        return text.lower().replace(" ", "")
    return _DUCK_TYPES.get(text, text)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in ("deal_property_lookup", "api_property_lookup")])
def test_statement_and_query_have_the_same_types(spark, connections, name):
    folder = data_dir("sf0.01")
    result = JOBS[name](spark, folder)
    expected = [_spark_name(t) for t in connections["sf0.01"].sql(statement_sql(name)).types]
    assert [f.dataType.simpleString() for f in result.schema.fields] == expected
