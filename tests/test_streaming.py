"""Tests for streaming restarts, including a crash between the target commit and Spark's checkpoint commit."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import arrow_table, create_df, collect_sorted_rows
from triplescape.sources.folder import FolderTarget
from triplescape.sources.tables import (
    IGNORED_CHANGES,
    INVALID_LINES,
    PREDICATE_CATALOG,
    TRIPLE_CHANGES,
    TRIPLE_LINES,
    TRIPLE_STATES,
    TRIPLES,
)
from triplescape.streaming import changes, lines
from triplescape.streaming.feed import Feed, await_all_queries

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


class StreamFixture:
    """The input directory, checkpoint directory and target for a streaming test."""

    def __init__(self, spark, base_dir):
        self.inbox = base_dir / "inbox"
        self.progress = base_dir / "progress"
        self.inbox.mkdir()
        self.feed = Feed(str(self.inbox), str(self.progress))
        self.target = FolderTarget(spark, str(base_dir / "target"))

    def receive(self, table, *rows):
        pq.write_table(
            arrow_table(table.columns, rows),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )

    def run(self, job, *args):
        await_all_queries(job(self.feed, self.target, *args))

    def forget_last_batch(self):
        for commits_dir in self.progress.glob("*/commits"):
            last_batch_id = max(
                commits_dir.glob("[0-9]*"),
                key=lambda path: int(path.name.partition(".")[0]),
            ).name.partition(".")[0]
            for name in (
                last_batch_id,
                f"{last_batch_id}.crc",
                f".{last_batch_id}.crc",
            ):
                (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def site(spark, tmp_path):
    return StreamFixture(spark, tmp_path)


def make_line(line_id, text):
    return (line_id, "d", "file.tsv", text)


def make_change(change_id, op, days_ago):
    return (change_id, "d", op, "s", "p", "o", NOON - timedelta(days=days_ago), NOON)


def test_replayed_batch_is_not_committed_twice(spark, site):
    catalog = create_df(spark, PREDICATE_CATALOG.columns, [("d", "hidden", 1, 0)])

    def start_streams(source, target):
        return lines.keep_counting(source, target) + lines.start_curation_streams(
            source, FolderTarget(spark, curated_path), catalog
        )

    curated_path = str(site.inbox.parent / "curated")
    site.receive(
        TRIPLE_LINES,
        make_line(1, "a\tp\tb"),
        make_line(2, "a\thidden\tb"),
        make_line(3, "too short"),
    )
    site.run(start_streams)
    site.forget_last_batch()
    site.receive(TRIPLE_LINES, make_line(4, "a\tp\tb"))
    site.run(start_streams)
    assert collect_sorted_rows(site.target.read(lines.PREDICATE_COUNTS)) == [
        ("d", "hidden", 1),
        ("d", "p", 2),
    ]
    assert collect_sorted_rows(FolderTarget(spark, curated_path).read(TRIPLES)) == [
        (1, "d", "a", "p", "b"),
        (4, "d", "a", "p", "b"),
    ]
    for target in (site.target, FolderTarget(spark, curated_path)):
        assert collect_sorted_rows(target.read(INVALID_LINES)) == [
            make_line(3, "too short")
        ]


def test_entity_ids_are_stable_across_restarts(site):
    site.receive(TRIPLE_LINES, make_line(1, "m\tp\tz"))
    site.run(lines.keep_numbering)
    assert collect_sorted_rows(site.target.read(lines.ENTITY_DEGREES)) == [
        ("d", "m", 0, 1, 0),
        ("d", "z", 1, 0, 1),
    ]
    site.forget_last_batch()
    site.receive(TRIPLE_LINES, make_line(2, "a\tp\tz"), make_line(3, "m\tp\tm"))
    site.run(lines.keep_numbering)
    expected = [("d", "a", 2, 1, 0), ("d", "m", 0, 2, 1), ("d", "z", 1, 0, 2)]
    assert collect_sorted_rows(site.target.read(lines.ENTITY_DEGREES)) == expected


def test_later_batches_do_not_read_dictionary_or_commit_log(site, monkeypatch):
    events = []
    original_scan = FolderTarget._scan
    original_commits = FolderTarget._commits
    original_commit = FolderTarget.commit
    monkeypatch.setattr(
        FolderTarget,
        "_scan",
        lambda *args: events.append(args[1].name) or original_scan(*args),
    )
    monkeypatch.setattr(
        FolderTarget,
        "_commits",
        lambda self: events.append("log") or original_commits(self),
    )
    monkeypatch.setattr(
        FolderTarget,
        "commit",
        lambda *args, **kwargs: original_commit(*args, **kwargs)
        or events.append("commit"),
    )
    for line_id in range(3):
        site.receive(TRIPLE_LINES, make_line(line_id, f"hub\tp\t{line_id}"))
    await_all_queries(
        lines.keep_numbering(replace(site.feed, files_per_batch=1), site.target)
    )
    assert events[events.index("commit") :] == [
        "commit",
        "next_ids",
        "commit",
        "next_ids",
        "commit",
    ]
    assert collect_sorted_rows(site.target.read(lines.ENTITY_DEGREES).select("id")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    with pytest.raises(ValueError, match="not numbered by the stream"):
        lines.keep_numbering(
            replace(site.feed, progress=f"{site.progress} of another stream"),
            site.target,
        )


def test_late_and_duplicate_changes_count_once_and_do_not_restore_deleted_triples(site):
    def start_streams(source, target):
        return changes.watch_hours(source, target) + changes.watch_triples(
            source, target
        )

    site.receive(
        TRIPLE_CHANGES, make_change(1, "delete", 0), make_change(2, "rename", 0)
    )
    site.run(start_streams)
    site.receive(
        TRIPLE_CHANGES, make_change(3, "add", 400), make_change(1, "delete", 0)
    )
    site.run(start_streams)
    assert collect_sorted_rows(
        site.target.read(changes.HOURLY_CHANGES).drop("hour_start")
    ) == [("d", 0, 1, 0), ("d", 1, 0, 1)]
    assert collect_sorted_rows(
        site.target.read(TRIPLE_STATES).select("present", "change_id")
    ) == [(False, 1)]
    assert collect_sorted_rows(
        site.target.read(IGNORED_CHANGES).select("change_id")
    ) == [(2,)]


def test_query_failure_stops_other_queries(spark, site):
    def fail_batch(_):
        raise OSError("disk full")

    site.receive(TRIPLE_LINES, make_line(1, "a\tp\tb"))
    polling_source = Feed(site.feed.inbox, site.feed.progress, interval="1 second")
    stream_df = polling_source.read(spark, TRIPLE_LINES)
    healthy_query = polling_source.deliver(
        "healthy", stream_df, site.target, lambda _: []
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_all_queries(
            [
                healthy_query,
                polling_source.deliver("failing", stream_df, site.target, fail_batch),
            ]
        )
    assert not healthy_query.isActive
