"""Check that every job and report with an exact result returns the same rows as its reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

import logweir
from logweir.plain_sql import has_sql, sql_for
from logweir.tables import DIMENSIONS
from tests.compare import assert_same_rows, run_sql

SNAPSHOTS = ("shop_snapshot", "awkward_snapshot", "empty_snapshot")


def find_functions_with_sql() -> list[Callable]:
    names = [
        module.name
        for module in pkgutil.walk_packages(logweir.__path__, "logweir.")
        if "__" not in module.name
    ]
    return [
        function
        for name in names
        for _, function in inspect.getmembers(
            importlib.import_module(name), inspect.isfunction
        )
        if function.__module__ == name and has_sql(function)
    ]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since jobs on inputs this small spend most of their time waiting."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_same_rows_as_sql"
    ]

    def run_case(function: Callable, snapshot: str):
        session = spark.newSession()
        session.conf.set(
            "spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone")
        )
        return function(session, snapshot).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["function"], case["snapshot"]): pool.submit(
                run_case, case["function"], request.getfixturevalue(case["snapshot"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "function", find_functions_with_sql(), ids=lambda function: function.__name__
)
@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_same_rows_as_sql(request, results, function, snapshot):
    actual = results[function, snapshot].result()
    expected = run_sql(sql_for(function), request.getfixturevalue(snapshot))
    surrogate_key_columns = [
        name for name in actual.column_names if name not in expected.column_names
    ]
    for name in surrogate_key_columns:
        ids = actual[name].to_pylist()
        assert None not in ids
        if name == "row_id":
            layers = (
                actual["layer"].to_pylist() if "layer" in actual.column_names else ids
            )
            assert len(set(zip(layers, ids))) == len(ids)
        else:
            natural_keys = actual[list(DIMENSIONS[name].columns)[-1]].to_pylist()
            assert (
                len(set(ids))
                == len(set(natural_keys))
                == len(set(zip(ids, natural_keys)))
            )
    assert_same_rows(actual.drop_columns(surrogate_key_columns), expected)
