"""End-to-end tests for batch jobs, run from the CLI or directly against a target, including reruns."""

import pyarrow.parquet as pq
import pytest

from tests.support import create_df, create_lines_df, collect_sorted_rows
from triplescape.cli import main, discover_queries
from triplescape.jobs import load, release
from triplescape.jobs.tiling import write_edge_tiles
from triplescape.operators.catalog import filter_by_catalog
from triplescape.operators.triples import parse
from triplescape.plans.inputs import read_all_triples
from triplescape.runtime.session import fits_broadcast
from triplescape.sources import tables
from triplescape.sources.database import DatabaseTarget
from triplescape.sources.folder import FolderTarget
from triplescape.sources.target import Append
from triplescape.streaming.lines import PREDICATE_COUNTS

LINES = [
    "Ada\tknows\tBo",
    "Ada\tknows\tBo",
    "Bo\tit's\tCy",
    "Ada\tborn\t1815",
    "too\tshort",
]


@pytest.fixture
def target(spark, tmp_path):
    return FolderTarget(spark, str(tmp_path / "target"))


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "triples.tsv").write_text("\n".join(LINES))
    common_args = [
        "--dataset",
        "d",
        "--input",
        str(tmp_path / "triples.tsv"),
        "--target",
        str(tmp_path / "target"),
    ]
    return lambda command, *extra_args: main([command, *common_args, *extra_args])


def append(target, table, *rows):
    target.commit(Append(table, create_df(target.spark, table.columns, rows)))


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_counts_are_appended_or_merged(spark, run, target):
    run("count")
    assert collect_sorted_rows(
        target.read(tables.INVALID_LINES).select("dataset", "line")
    ) == [("d", "too\tshort")]
    run("count")
    assert target.read(tables.PREDICATE_CATALOG).count() == 6
    append(target, tables.PREDICATE_CATALOG, ("d", "born", None, 0))
    for _ in range(2):
        run("count", "--merge")
        expected = [
            ("d", "born", 1, 0),
            ("d", "it's", 1, None),
            ("d", "knows", 2, None),
        ]
        assert collect_sorted_rows(target.read(tables.PREDICATE_CATALOG)) == expected


def test_count_flag_and_layout_with_jdbc_target(spark, run):
    url = "jdbc:derby:memory:viewer;create=true"
    database = DatabaseTarget(spark, url, text_type="VARCHAR(500)")
    options = ["--target", url, "--text-type", "VARCHAR(500)"]
    with pytest.raises(SystemExit, match="no predicate catalog"):
        run("layout", *options)
    run("count", *options)
    append(database, tables.PREDICATE_CATALOG, ("d", "born", None, 0))
    append(database, tables.CANVAS_META, ("d", 1, 1), ("other", 2, 2))
    run("layout", *options, "--iterations", "2", "--replace")
    assert collect_sorted_rows(database.read(tables.CANVAS_META)) == [
        ("d", 4000, 4000),
        ("other", 2, 2),
    ]
    edges_df = database.read(tables.DRAWN_EDGES).select(
        "source_id", "source_label", "target_id", "target_label"
    )
    assert collect_sorted_rows(edges_df) == [
        (0, "Ada", 1, "Bo"),
        (0, "Ada", 1, "Bo"),
        (1, "Bo", 2, "Cy"),
    ]


def test_filtering_by_catalog_of_unknown_size_does_not_shuffle_triples(spark):
    catalog_df = spark.createDataFrame(
        [("d", "born", 1, 0)], tables.PREDICATE_CATALOG.columns
    )
    assert not fits_broadcast(catalog_df)
    filtered_df = filter_by_catalog(parse(create_lines_df(spark, LINES)), catalog_df)
    assert (
        "Exchange hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert filtered_df.count() == 3


def test_encoding_scans_input_once(spark, target, tiny_tasks):
    lines_df, rows_read = with_read_counter(create_lines_df(spark, LINES))
    load.encode_lines(parse(lines_df), target)
    assert (rows_read.value, target.read(load.ENCODED_LINES).count()) == (5, 4)


def test_tile_files_are_sorted_by_tile(spark, sample_tables, target, tmp_path):
    drawn_edges_df, canvases_df = (
        table.read(spark, sample_tables.folder)
        for table in (tables.DRAWN_EDGES, tables.CANVAS_META)
    )
    write_edge_tiles(drawn_edges_df, canvases_df, target)
    arrow_tables = [
        pq.ParquetFile(path).read()
        for path in sorted(tmp_path.glob("target/*/*/dataset=atlas/*.parquet"))
    ]
    tiles = [
        (row["tile_x"], row["tile_y"])
        for table in arrow_tables
        for row in table.to_pylist()
    ]
    assert tiles and tiles == sorted(tiles)


def test_layout_resumes_from_checkpoint_after_failed_write(run, target, tmp_path):
    options = [
        "--iterations",
        "2",
        "--side",
        "900",
        "--progress",
        str(tmp_path / "progress"),
    ]
    (tmp_path / "a file").touch()
    with pytest.raises(Exception, match="a file"):
        run("layout", *options, "--target", str(tmp_path / "a file"))
    run("layout", *options)
    assert len(list((tmp_path / "progress" / "points").iterdir())) == 1
    assert (
        target.read(tables.DRAWN_EDGES).count(),
        target.read(tables.CANVAS_META).count(),
    ) == (4, 0)


def test_stream_counts_new_triple_files_incrementally(target, tmp_path):
    (tmp_path / "inbox").mkdir()
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("inbox", "target", "progress")
    ]
    for name, text in (("first.tsv", "\r\n".join(LINES)), ("second.tsv", LINES[0])):
        (tmp_path / "inbox" / name).write_text(text)
        main(["stream", "counts", "--dataset", "d", *path_args])
    assert collect_sorted_rows(target.read(PREDICATE_COUNTS)) == [
        ("d", "born", 1),
        ("d", "it's", 1),
        ("d", "knows", 3),
    ]
    assert collect_sorted_rows(target.read(tables.INVALID_LINES).select("line")) == [
        ("too\tshort",)
    ]


def test_builtin_query_writes_result(spark, odd_tables, tmp_path):
    main(
        [
            "query",
            "canvas_plan",
            "--tables",
            odd_tables.folder,
            "--output",
            str(tmp_path / "plan"),
        ]
    )
    expected_df = discover_queries()["canvas_plan"](spark, odd_tables.folder)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "plan"))
    ) == collect_sorted_rows(expected_df)


def test_replaying_change_feed_after_incremental_merges_is_idempotent(
    spark, odd_tables, target
):
    changes_df = tables.TRIPLE_CHANGES.read(spark, odd_tables.folder)
    release.initialize_release(read_all_triples(spark, odd_tables.folder), target)
    release.merge_changes(changes_df.filter("change_id = 1"), target)
    release.merge_changes(changes_df.filter("change_id > 1"), target)
    rows_before_replay = collect_sorted_rows(target.read(tables.TRIPLE_STATES))
    release.merge_changes(changes_df, target)
    assert collect_sorted_rows(target.read(tables.TRIPLE_STATES)) == rows_before_replay
    assert collect_sorted_rows(
        target.read(tables.IGNORED_CHANGES).select("change_id")
    ) == [(8,), (9,), (10,), (11,)]


def test_add_names_is_idempotent_and_preserves_ids(spark, target):
    append(target, release.STABLE_IDS, (7, "old"), (3, "unused"))
    for _ in range(2):
        release.add_names(
            create_df(spark, "name string", [("old",), ("new",), ("",)]), target
        )
        assert collect_sorted_rows(target.read(release.STABLE_IDS)) == [
            (3, "unused"),
            (7, "old"),
            (8, ""),
            (9, "new"),
        ]
