"""Check that each query with a reference SQL statement returns the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillbook.queries.catalog import all_queries
from tillbook.queries.statements import load_statement, list_statement_files

CASES = [("awkward_dir", name) for name in list_statement_files()]
CASES += [
    ("small_dir", name)
    for name in ("report_cells", "report_lines", "order_summary", "upload_validation")
]
CASES += [
    ("empty_dir", name)
    for name in (
        "single_branch_report",
        "report_cells",
        "grand_total_discount",
        "customer_value",
    )
]
CASES += [
    ("empty_dir", name) for name in ("channel_payment_table", "upload_sales_report")
]


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since one query on tiny tables leaves most cores idle."""

    def run_comparison(data_dir: str, name: str) -> int:
        return assert_matches_sql(
            all_queries()[name](spark, data_dir), load_statement(name), data_dir
        )

    selected_cases = [
        (item.callspec.params["folder"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (folder, name): pool.submit(
            run_comparison, request.getfixturevalue(folder), name
        )
        for folder, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "name"), CASES)
def test_query_matches_its_statement(comparisons, folder, name):
    row_count = comparisons[folder, name].result()
    assert row_count > 0 or folder == "empty_dir"


def test_every_statement_belongs_to_a_query():
    assert set(list_statement_files()) <= set(all_queries())
