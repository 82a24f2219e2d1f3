"""Check that every query with reference SQL returns the same result as that SQL."""

from importlib import import_module

import pytest

from shelfwise.operators.preparation import NoRatingsLeftError
from shelfwise.plans import named_queries
from tests.support import assert_tables_equal, query_results, run_sql

SQL_STATEMENTS = {
    name: statement
    for name, query in named_queries().items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(case["name"], case["folder"]) for case in selected_params]
    with query_results(spark, folders, cases) as futures:
        yield futures


@pytest.mark.parametrize("folder", ["tiny", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, folders, name, folder):
    if (name, folder) == ("prepare_ratings", "empty"):
        assert isinstance(results[name, folder].exception(), NoRatingsLeftError)
        return
    expected = run_sql(folders[folder], SQL_STATEMENTS[name])
    assert len(expected) or folder == "empty"
    assert_tables_equal(results[name, folder].result(), expected)
