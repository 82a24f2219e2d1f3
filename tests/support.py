"""Helpers for building small tables and comparing results."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.plans import named_queries
from shelfwise.sources.schemas import TABLES


def make_arrow_table(schema, records):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def table(spark, schema, records):
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    records = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir, statement):
    """Run a DuckDB statement over the tables in a data directory and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: field.type == pa.float64()
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if field.type == pa.float64():
            assert actual_col.null_count == expected_col.null_count, field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def assert_scalable_plan(df):
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@contextmanager
def query_results(spark, folders, cases):
    """Run ``(query, folder)`` cases concurrently, since each mostly waits, and yield their futures.

    Check the physical plan of each result and of every intermediate DataFrame that is written.
    """
    queries = named_queries()
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def checked_write(df):
        assert_scalable_plan(df)
        return original_write(df)

    def run_query(name, folder):
        result_df = queries[name](spark, folders[folder])
        assert_scalable_plan(result_df)
        return result_df.toArrow()

    pool = ThreadPoolExecutor(5)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(checked_write))
        try:
            yield {case: pool.submit(run_query, *case) for case in cases}
        finally:
            pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before(monkeypatch, owner, name, when):
    """Simulate a job crash by failing the first call to a function whose arguments satisfy ``when``."""
    original, failed_calls = getattr(owner, name), []

    def fail_once(*args, **kwargs):
        if not failed_calls and when(*args):
            failed_calls.append(args)
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, fail_once)
        try:
            yield
        except Exception as error:
            if "stopped by the test" not in str(error):
                raise
    assert failed_calls
