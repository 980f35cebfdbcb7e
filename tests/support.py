"""Helpers for building small DataFrames and comparing results with DuckDB."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(schema_ddl, rows):
    schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema_ddl.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark, schema_ddl, rows):
    return spark.createDataFrame(arrow_table(schema_ddl, rows), schema_ddl)


def graph(spark, vertex_ids, edges):
    return create_df(spark, "id bigint", [(id,) for id in vertex_ids]), create_df(
        spark, "src bigint, dst bigint", edges
    )


def create_lines_df(spark, lines, dataset="d"):
    rows = [(line_id, dataset, "file.tsv", line) for line_id, line in enumerate(lines)]
    return create_df(
        spark, "line_id bigint, dataset string, file_name string, line string", rows
    )


@contextmanager
def jobs_of(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setJobGroup(job_group, "counted")
    try:
        yield job_ids
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(df):
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def shuffle_write_bytes(spark, job_ids):
    """Return the total shuffle bytes written by the given jobs."""
    sc = spark.sparkContext
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                is_equal = math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-13) or (
                    math.isnan(a) and math.isnan(b)
                )
            else:
                is_equal = a == b
            assert is_equal, f"{actual_row} instead of {expected_row}"


def arrow_to_tuples(table):
    """Convert an Arrow table to a list of tuples, with timestamps as naive UTC datetimes."""
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


class DuckDBTables:
    """DuckDB views over a directory of Parquet tables. Statistical checks apply only when `lifelike` is set."""

    def __init__(self, folder, lifelike=False):
        self.folder, self.lifelike = str(folder), lifelike
        self._database = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self._database.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")

    def register(self, name, table):
        self._database.register(name, table)

    def arrow(self, sql):
        return self._database.sql(sql).to_arrow_table()

    def rows(self, sql):
        return arrow_to_tuples(self.arrow(sql))

    def row(self, sql):
        (single_row,) = self.rows(sql)
        return single_row

    def assert_same(self, sql, other_sql, tolerance=1e-9):
        assert_same_rows(self.rows(sql), self.rows(other_sql), tolerance)

    def assert_none(self, sql):
        unexpected_rows = self.rows(sql)
        assert (
            not unexpected_rows
        ), f"{len(unexpected_rows)} rows, such as {unexpected_rows[0]}, from: {sql}"
