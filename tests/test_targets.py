"""Tests for folder and database targets. The database is Derby, embedded in the Spark JVM."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from triplescape.sources import folder
from triplescape.sources.database import DatabaseTarget
from triplescape.sources.folder import FolderTarget
from triplescape.sources.tables import (
    CANVAS_META,
    DRAWN_EDGES,
    PREDICATE_CATALOG,
    Table,
)
from triplescape.sources.target import Append, Replace

NOTES = Table("notes", "dataset string, note string", by_dataset=True)


def create_notes_df(spark, *rows):
    return create_df(spark, NOTES.columns, rows)


def run_sql(spark, url, *statements):
    connection = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    statement = connection.createStatement()
    for sql in statements:
        statement.execute(sql)
    return statement.getResultSet()


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def database(spark, url):
    return DatabaseTarget(spark, url, text_type="VARCHAR(200)")


@pytest.fixture(params=["folder", "database"])
def target(request, spark, tmp_path):
    return (
        FolderTarget(spark, str(tmp_path))
        if request.param == "folder"
        else request.getfixturevalue("database")
    )


def test_append_accumulates_and_replace_overwrites_only_its_dataset(spark, target):
    special_name = "it's a.replace.b/\N{SNOWMAN}"
    assert collect_sorted_rows(target.read(NOTES)) == []
    target.commit(
        Append(NOTES, create_notes_df(spark, (special_name, "old"), ("", "kept")))
    )
    target.commit(
        Append(NOTES, create_notes_df(spark, (special_name, "older"), ("", "kept")))
    )
    target.commit(
        Replace(
            NOTES, create_notes_df(spark, (special_name, "new")), dataset=special_name
        )
    )
    target.commit(Append(NOTES, create_notes_df(spark, (special_name, "later"))))
    assert collect_sorted_rows(target.read(NOTES)) == [
        ("", "kept"),
        ("", "kept"),
        (special_name, "later"),
        (special_name, "new"),
    ]
    target.commit(Replace(NOTES, target.read(NOTES).filter("note = 'new'")))
    assert collect_sorted_rows(target.read(NOTES)) == [(special_name, "new")]


def test_commit_is_atomic_on_partial_failure(spark, target):
    target.commit(Append(NOTES, create_notes_df(spark, ("d", "old"))))
    canvas_df = create_df(spark, CANVAS_META.columns, [("d", 1, 1)])
    failing_df = canvas_df.repartition(1).withColumn(
        "width", F.raise_error(F.lit("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        target.commit(
            Replace(NOTES, create_notes_df(spark, ("d", "new")), "d"),
            Replace(CANVAS_META, failing_df, "d"),
        )
    assert (
        collect_sorted_rows(target.read(NOTES)),
        collect_sorted_rows(target.read(CANVAS_META)),
    ) == ([("d", "old")], [])
    target.commit(
        Replace(NOTES, create_notes_df(spark, ("d", "new")), "d"),
        Replace(CANVAS_META, canvas_df, "d"),
    )
    assert (
        collect_sorted_rows(target.read(NOTES)),
        collect_sorted_rows(target.read(CANVAS_META)),
    ) == ([("d", "new")], [("d", 1, 1)])


def test_upserts_keep_latest_row_per_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder, "UPSERTS_PER_REWRITE", 2)
    table = Table("latest", NOTES.columns, key=("dataset",))
    target = FolderTarget(spark, str(tmp_path))
    expected = {}
    for rows in ([("a", "1"), ("b", "1")], [("a", None)], [("c", "3")], [("b", "4")]):
        target.commit(target.upsert(table, create_notes_df(spark, *rows)))
        expected |= rows
        assert dict(collect_sorted_rows(target.read(table))) == expected
    assert len(list((tmp_path / "latest").glob("*.replace"))) == 1


def test_dataset_filter_prunes_other_partitions(spark, tmp_path):
    target = FolderTarget(spark, str(tmp_path))
    target.commit(
        Append(NOTES, create_notes_df(spark, ("a", "wanted"), ("b", "other")))
    )
    for file in tmp_path.glob("notes/*/dataset=b/*.parquet"):
        # Corrupt the file so the read fails unless its partition is pruned.
        file.write_bytes(b"not parquet")
    assert collect_sorted_rows(target.read(NOTES).filter("dataset = 'a'")) == [
        ("a", "wanted")
    ]


def test_long_dataset_names_stay_distinct_and_support_replace_and_pruning(
    spark, tmp_path
):
    first_name = "\u6f22" * 300
    second_name = "\u6f22" * 300 + "!"
    target = FolderTarget(spark, str(tmp_path))
    target.commit(
        Append(
            NOTES,
            create_notes_df(
                spark, (first_name, "old"), (second_name, "kept"), ("b", "other")
            ),
        )
    )
    canvas_df = create_df(spark, CANVAS_META.columns, [(first_name, 1, 1)])
    for _ in range(2):
        target.commit(
            Replace(NOTES, create_notes_df(spark, (first_name, "new")), first_name),
            Replace(CANVAS_META, canvas_df, first_name),
        )
    assert collect_sorted_rows(target.read(NOTES)) == [
        ("b", "other"),
        (first_name, "new"),
        (second_name, "kept"),
    ]
    assert collect_sorted_rows(target.read(CANVAS_META)) == [(first_name, 1, 1)]
    for file in tmp_path.glob("notes/*/dataset=b/*.parquet"):
        # Corrupt the file so the read fails unless its partition is pruned.
        file.write_bytes(b"not parquet")
    assert collect_sorted_rows(
        target.read(NOTES).filter(F.col("dataset") == second_name)
    ) == [(second_name, "kept")]


def test_interleaved_writers_preserve_commit_order(spark, tmp_path):
    writer_a = FolderTarget(spark, str(tmp_path))
    writer_b = FolderTarget(spark, str(tmp_path))
    for index, target in enumerate([writer_a, writer_b, writer_b, writer_a]):
        target.commit(Replace(NOTES, create_notes_df(spark, ("d", str(index))), "d"))
    assert collect_sorted_rows(writer_b.read(NOTES)) == [("d", "3")]


def test_small_upserts_do_not_compact_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder, "UPSERTS_PER_REWRITE", 2)
    table = Table("latest", NOTES.columns, key=("dataset",))
    target = FolderTarget(spark, str(tmp_path))
    for row_count in (5000, 1, 1, 1):
        target.commit(
            target.upsert(
                table,
                spark.range(row_count).selectExpr(
                    "string(id) AS dataset", "uuid() AS note"
                ),
            )
        )
    assert not list((tmp_path / "latest").glob("*.replace"))
    assert target.read(table).count() == 5000


def test_read_does_not_create_table(spark, url, database):
    assert database.read(PREDICATE_CATALOG).isEmpty() and not database.has(
        PREDICATE_CATALOG
    )
    assert not run_sql(
        spark, url, "SELECT 1 FROM sys.systables WHERE tabletype = 'T'"
    ).next()


def test_drawn_edges_use_partitioned_jdbc_read(spark, database):
    edges = [
        ("d", id, 0, "a", "b", 10.0, 11.0, "", "LINESTRING(0 1,2 3)")
        for id in range(64)
    ]
    database.commit(Append(DRAWN_EDGES, create_df(spark, DRAWN_EDGES.columns, edges)))
    assert collect_sorted_rows(database.read(DRAWN_EDGES)) == edges
    assert (
        len(
            set(
                collect_sorted_rows(
                    database.read(DRAWN_EDGES).select(F.spark_partition_id())
                )
            )
        )
        == 16
    )


def test_existing_catalog_keeps_its_schema_and_defaults(spark, url, database):
    run_sql(
        spark,
        url,
        """CREATE TABLE predict (id INT GENERATED ALWAYS AS IDENTITY, dataset VARCHAR(9), name VARCHAR(9),
        "COUNT" BIGINT, keep SMALLINT NOT NULL DEFAULT 1)""",
    )
    counts_df = create_df(
        spark, "dataset string, name string, count bigint", [("d", "p", 2)]
    )
    database.commit(Append(PREDICATE_CATALOG, counts_df))
    flags_df = database.read(PREDICATE_CATALOG).filter("dataset = 'd' AND keep = 1")
    assert collect_sorted_rows(flags_df) == [("d", "p", 2, 1)]
    assert (
        "*EqualTo(DATASET,d)"
        in flags_df._jdf.queryExecution().executedPlan().toString()
    )


def test_rejected_row_rolls_back_entire_commit(spark, url, database):
    run_sql(spark, url, "CREATE TABLE notes (dataset VARCHAR(9), note VARCHAR(3))")
    database.commit(Append(NOTES, create_notes_df(spark, ("d", "old"))))
    with pytest.raises(Exception, match="truncation"):
        database.commit(
            Replace(NOTES, create_notes_df(spark, ("d", "new"), ("d", "too long")), "d")
        )
    assert collect_sorted_rows(database.read(NOTES)) == [("d", "old")]
    assert not run_sql(
        spark, url, "SELECT 1 FROM sys.systables WHERE tablename LIKE 'STAGING%'"
    ).next()


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_save = DatabaseTarget._save

    def save_with_retry(self, df, table_name, mode):
        for _ in range(2 if mode == "append" else 1):
            original_save(self, df, table_name, mode)

    monkeypatch.setattr(DatabaseTarget, "_save", save_with_retry)
    database.commit(
        Append(
            NOTES, create_notes_df(spark, ("d", "twin"), ("d", "twin"), ("d", "single"))
        )
    )
    assert collect_sorted_rows(database.read(NOTES)) == [
        ("d", "single"),
        ("d", "twin"),
        ("d", "twin"),
    ]


def test_spatial_column_is_populated_via_geometry_constructor(spark, url, database):
    # Derby has no spatial types, so stub the geometry with a regex Pattern, which exposes its source text.
    run_sql(
        spark,
        url,
        "CREATE TYPE geometry EXTERNAL NAME 'java.util.regex.Pattern' LANGUAGE JAVA",
        """CREATE FUNCTION ST_GeomFromText(wkt VARCHAR(200)) RETURNS geometry
        LANGUAGE JAVA PARAMETER STYLE JAVA NO SQL EXTERNAL NAME 'java.util.regex.Pattern.compile'""",
        """CREATE TABLE edge (dataset VARCHAR(9), source_id BIGINT, target_id BIGINT, source_label VARCHAR(9),
        target_label VARCHAR(9), source_size DOUBLE, target_size DOUBLE, edge_label VARCHAR(9), position geometry)""",
    )
    edge = ("d", 1, 2, "a", "b", 10.0, 11.0, "", "LINESTRING(0.0 1.0,2.0 3.0)")
    database.commit(Append(DRAWN_EDGES, create_df(spark, DRAWN_EDGES.columns, [edge])))
    result_set = run_sql(spark, url, "SELECT position FROM edge")
    assert result_set.next() and result_set.getObject(1).pattern() == edge[-1]
