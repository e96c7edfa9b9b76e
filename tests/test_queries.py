"""Tests that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

from cardsieve.cli import get_query_registry
from cardsieve.errors import MissingExportError
from cardsieve.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import get_physical_plan
from tests.support.tables import session_settings

QUERIES = get_query_registry()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            import_module(f"{query.__module__}_sql"), f"{name.upper()}_SQL", None
        )
    )
}
QUERIES_REQUIRING_EXPORT = ("extract_daily_export", "daily_warehouse_run")

# Force the plans used for very large tables: disable broadcast joins and split larger accounts as hot keys.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "18",
    BROADCAST_BYTES_SETTING: "0",
}
SETTINGS = {"sample_dir": {}, "awkward_dir": LARGE_SCALE_SETTINGS, "empty_dir": {}}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark) -> dict[str, Future]:
    """Return a comparison future per selected query on one dataset, run concurrently since planning time dominates."""
    dataset = request.param
    data_dir = request.getfixturevalue(request.param)

    def compare(name: str) -> None:
        if dataset == "empty_dir" and name in QUERIES_REQUIRING_EXPORT:
            with pytest.raises(MissingExportError):
                QUERIES[name](spark, data_dir)
            return
        result_df = QUERIES[name](spark, data_dir)
        expected = run_sql(data_dir, SQL[name])
        assert expected.num_rows > 0 or dataset != "awkward_dir"
        assert not any(
            join in get_physical_plan(result_df)
            for join in ("CartesianProduct", "NestedLoopJoin")
        )
        assert_same_rows(result_df, expected)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with session_settings(spark, SETTINGS[dataset]), ThreadPoolExecutor(6) as pool:
        return {
            case["name"]: pool.submit(compare, case["name"])
            for case in cases
            if case["comparisons"] == dataset
        }


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_docs_list_every_query_with_its_docstring():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in query_docs
    ] == []
