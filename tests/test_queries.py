"""Check that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import inspect
import re
from datetime import date

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    data_dir,
    collect_tuples,
    line,
    get_physical_plan,
    rows,
    write_table,
)
from trafficlens.execution import BROADCAST_LIMIT_SETTING
from trafficlens.queries.catalog import all_queries

parametrize_sql_queries = pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(query, statement, id=name)
        for name, query in all_queries().items()
        if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
    ],
)


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@parametrize_sql_queries
def test_query_matches_sql_on_sample_tables(spark, query, statement):
    input_dir = data_dir("sf0.01")
    result_df = query(spark, input_dir)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, statement, input_dir)


@parametrize_sql_queries
def test_query_matches_sql_on_edge_cases_without_broadcast(
    spark, settings, odd_folder, query, statement
):
    settings({BROADCAST_LIMIT_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert_matches_sql(query(spark, odd_folder), statement, odd_folder)


@pytest.mark.parametrize(
    ("name", "descending", "tie"),
    [
        ("ip_summary", ["hits"], "ip"),
        ("weekly_rollup", ["hits_week", "rpm_week"], "ip"),
        ("weekly_rollup_span", ["hits_week", "rpm_week"], "ip"),
        ("reputation_matched", ["abuse_confidence_score", "hits"], "ip_address"),
    ],
)
def test_sorted_queries_order_descending_with_nulls_last(spark, name, descending, tie):
    actual = collect_tuples(
        all_queries()[name](spark, data_dir("sf0.01")), *descending, tie
    )

    def sort_key(row):
        return (
            [(value is None, -(value or 0)) for value in row[:-1]],
            row[-1] is None,
            row[-1] or "",
        )

    assert len(actual) > 50 and actual == sorted(actual, key=sort_key)


def test_listing_lead_times_include_initial_abuse_list(spark, tmp_path):
    flagged_on_december_23 = [
        (n, "a.log", line(ip, 80 * 86400, status=404)) for n, ip in enumerate("ab")
    ]
    write_table(tmp_path / "access_log.parquet", "access_log", flagged_on_december_23)
    scores = [(ip, None, None, None, score) for ip, score in (("a", "50"), ("b", "49"))]
    write_table(tmp_path / "reputation.parquet", "reputation", scores)
    updates = [("20251230_50.csv", ip, "90") for ip in "ab"]
    write_table(tmp_path / "reputation_updates.parquet", "reputation_updates", updates)
    result_df = all_queries()["listing_lead_times"](spark, str(tmp_path))
    assert rows(result_df, "ip", "first_listed", "lead_days") == [
        ("a", date(2025, 12, 21), -2),
        ("b", date(2025, 12, 30), 7),
    ]
