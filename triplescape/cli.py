"""Command-line interface. Run `python -m triplescape <command>`, or pass this package's `__main__.py` to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplescape.jobs.count import count_predicates, recount_predicates
from triplescape.jobs.draw import draw, redraw
from triplescape.jobs.merge import merge_entities
from triplescape.jobs.serving import publish_geometries, render
from triplescape.operators.drawing.edges import extract_published_vertices
from triplescape.operators.drawing.raster import DEFAULT_RESOLUTION
from triplescape.operators.layout.canvas import DEFAULT_COEFFICIENT
from triplescape.operators.layout.force_directed import LayoutSettings
from triplescape.operators.layout.incremental import SETTLING_ITERATIONS
from triplescape.operators.layout.repulsion import (
    CutoffRepulsion,
    ExactRepulsion,
    GridRepulsion,
)
from triplescape.operators.layout.shards import AcrossTasks, WithinTasks
from triplescape.plans import (
    curation,
    drawing,
    entities,
    graph,
    layout,
    learning,
    loading,
    ranking,
    releases,
    streams,
)
from triplescape.runtime.scratch import scratch_scope, materialize_to_parquet
from triplescape.runtime.session import build_session
from triplescape.sources.database import DatabaseTarget
from triplescape.sources.folder import FolderTarget
from triplescape.sources.tables import (
    CANVAS_META,
    DRAWN_EDGES,
    PREDICATE_CATALOG,
    VERTICES,
)
from triplescape.sources.target import Target
from triplescape.sources.text import read_lines
from triplescape.streaming import changes, lines
from triplescape.streaming.feed import Feed, await_all_queries

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "TRIPLESCAPE_DB_PASSWORD"

REPULSION_STRATEGIES = {
    "grid": GridRepulsion(),
    "exact": ExactRepulsion(),
    "cutoff": CutoffRepulsion(),
}
SCHEDULES = {"across-tasks": AcrossTasks(), "within-tasks": WithinTasks()}

STREAMING_JOBS = {
    "counts": lines.keep_counting,
    "curated": lambda source, target: lines.start_curation_streams(
        source, target, target.read(PREDICATE_CATALOG)
    ),
    "entities": lines.keep_numbering,
    "hours": changes.watch_hours,
    "states": changes.watch_triples,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("triplescape").setLevel(logging.INFO)
    options.run(
        SparkSession.getActiveSession()
        or build_session(f"triplescape {options.command}"),
        options,
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = (
        loading,
        curation,
        entities,
        releases,
        ranking,
        graph,
        layout,
        drawing,
        learning,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    triple_lines = read_lines(spark, options.input, options.dataset)
    merge_entities(
        triple_lines, options.output, _create_target(spark, options), options.strict
    )


def _count(spark: SparkSession, options: argparse.Namespace) -> None:
    triple_lines = read_lines(spark, options.input, options.dataset)
    target = _create_target(spark, options)
    if options.merge:
        recount_predicates(triple_lines, target, options.strict, options.dataset)
    else:
        count_predicates(triple_lines, target, options.strict)


def _layout(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.replace and options.dataset is None:
        raise SystemExit("--replace needs --dataset")
    target = _create_target(spark, options)
    strategy_kwargs = {
        "repulsion": REPULSION_STRATEGIES[options.repulsion],
        "schedule": SCHEDULES[options.schedule],
    }
    draw(
        read_lines(spark, options.input, options.dataset),
        _load_catalog(spark, options, target),
        target,
        LayoutSettings(
            options.iterations, options.rate, seed=options.seed, **strategy_kwargs
        ),
        coefficient=options.coefficient,
        side=options.side,
        strict=options.strict,
        replace_dataset=options.dataset if options.replace else None,
        progress=FolderTarget(spark, options.progress) if options.progress else None,
    )


@scratch_scope()
def _redraw(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.dataset is None:
        raise SystemExit("redraw needs --dataset")
    triple_lines = read_lines(spark, options.input, options.dataset)
    target = _create_target(spark, options)
    if options.vertices:
        previous_vertices = VERTICES.scan(spark, options.vertices)
    else:
        previous_vertices = materialize_to_parquet(
            extract_published_vertices(
                target.read(DRAWN_EDGES).filter(F.col("dataset") == options.dataset)
            )
        )
    if previous_vertices.isEmpty():
        raise SystemExit(
            f"there is no earlier drawing of {options.dataset}; run layout first"
        )
    catalog = _load_catalog(spark, options, target)
    redraw_kwargs = {
        "seed": options.seed,
        "strict": options.strict,
        "iterations": options.iterations,
    }
    redraw(
        options.dataset,
        triple_lines,
        catalog,
        previous_vertices,
        options.side,
        target,
        **redraw_kwargs,
    )


def _spatial(spark: SparkSession, options: argparse.Namespace) -> None:
    target = _create_target(spark, options)
    publish_geometries(_read_drawn_edges(target), target)


@scratch_scope()
def _render(spark: SparkSession, options: argparse.Namespace) -> None:
    target = _create_target(spark, options)
    render(
        _read_drawn_edges(target),
        target.read(CANVAS_META),
        options.output,
        options.pixels,
    )


def _read_drawn_edges(target: Target) -> DataFrame:
    if not target.has(DRAWN_EDGES):
        raise SystemExit("the target holds no drawing; run layout first")
    return target.read(DRAWN_EDGES)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    source = Feed(
        options.inbox,
        options.progress,
        options.files_per_batch,
        options.interval,
        options.dataset,
    )
    await_all_queries(
        STREAMING_JOBS[options.job](source, FolderTarget(spark, options.target))
    )


@scratch_scope()
def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = discover_queries()[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _create_target(spark: SparkSession, options: argparse.Namespace) -> Target:
    if not options.target.startswith("jdbc:"):
        return FolderTarget(spark, options.target)
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    jdbc_options = {
        key: value for key, value in credentials.items() if value is not None
    } | dict(options.jdbc_option)
    return DatabaseTarget(
        spark, options.target, jdbc_options, text_type=options.text_type
    )


def _load_catalog(
    spark: SparkSession, options: argparse.Namespace, target: Target
) -> DataFrame:
    if options.catalog:
        return PREDICATE_CATALOG.scan(spark, options.catalog)
    if not target.has(PREDICATE_CATALOG):
        if isinstance(target, DatabaseTarget):
            raise SystemExit(
                "the database has no predicate catalog; check the URL, run count first or pass --catalog"
            )
        log.warning(
            "%s has no predicate catalog, so all predicates are drawn", options.target
        )
    return target.read(PREDICATE_CATALOG)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="triplescape", description="Count, rank and draw knowledge graphs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, **kwargs: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        subparser.set_defaults(run=handler)
        return subparser

    merge_parser = add_command(
        "merge", _merge, "Rewrite triple files so that each thing has one name."
    )
    _add_job_options(merge_parser)
    merge_parser.add_argument(
        "--output",
        required=True,
        help="a new folder for the dataset=<name> folders of triples",
    )

    count_parser = add_command(
        "count",
        _count,
        "Count triples per predicate into the catalog that curators flag.",
    )
    _add_job_options(count_parser)
    count_parser.add_argument(
        "--merge",
        action="store_true",
        help="replace earlier counts and keep their flags",
    )

    layout_parser = add_command(
        "layout",
        _layout,
        "Rank, size and lay out the kept triples, and write the drawing.",
    )
    _add_job_options(layout_parser)
    _add_drawing_options(layout_parser)
    layout_parser.add_argument(
        "--iterations", "--rounds", type=int, help="default: 500 ln(number of entities)"
    )
    layout_parser.add_argument(
        "--side", type=int, help="use this canvas side, and write no canvas row"
    )
    layout_parser.add_argument(
        "--rate",
        type=float,
        default=LayoutSettings.rate,
        help="canvas side per longest step",
    )
    layout_parser.add_argument(
        "--coefficient",
        type=float,
        default=DEFAULT_COEFFICIENT,
        help="scales the distance of nodes",
    )
    layout_parser.add_argument(
        "--repulsion", choices=REPULSION_STRATEGIES, default="grid"
    )
    layout_parser.add_argument(
        "--schedule",
        choices=SCHEDULES,
        default="across-tasks",
        help="within: for small datasets",
    )
    layout_parser.add_argument(
        "--replace",
        action="store_true",
        help="replace the dataset's drawing instead of appending",
    )
    layout_parser.add_argument(
        "--progress",
        help="a folder to save the layout to at intervals, and to continue from",
    )

    redraw_parser = add_command(
        "redraw",
        _redraw,
        "Draw a new release so that known entities keep their id and point.",
    )
    _add_job_options(redraw_parser)
    _add_drawing_options(redraw_parser)
    redraw_parser.add_argument(
        "--iterations",
        "--rounds",
        type=int,
        default=SETTLING_ITERATIONS,
        help="for new entities",
    )
    redraw_parser.add_argument(
        "--side", type=int, required=True, help="the canvas side of the earlier drawing"
    )
    redraw_parser.add_argument(
        "--vertices",
        help="Parquet table of the earlier vertices; default: those of the drawing",
    )

    _add_target_options(
        add_command(
            "spatial",
            _spatial,
            "Publish the target's drawings with a binary geometry column.",
        )
    )

    render_parser = add_command(
        "render", _render, "Render each of the target's drawings as a PNG picture."
    )
    _add_target_options(render_parser)
    render_parser.add_argument(
        "--output", required=True, help="a new folder for the pictures"
    )
    render_parser.add_argument(
        "--pixels", type=int, default=DEFAULT_RESOLUTION, help="their width and height"
    )

    stream_parser = add_command(
        "stream", _stream, "Keep a table current while files of lines or edits arrive."
    )
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder that files arrive in"
    )
    stream_parser.add_argument(
        "--dataset",
        help="the files are triple files of this dataset; default: they are Parquet",
    )
    stream_parser.add_argument(
        "--target", required=True, help="the folder of result tables"
    )
    stream_parser.add_argument(
        "--progress", required=True, help="the folder that a restart continues from"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--interval", help='such as "1 minute"; default: catch up and stop'
    )

    query_help = "\n".join(
        f"{name}\n    {inspect.getdoc(query)}"
        for name, query in discover_queries().items()
    )
    raw_formatter = argparse.RawDescriptionHelpFormatter
    query_parser = add_command(
        "query",
        _query,
        "Run a ready-made query.",
        epilog=query_help,
        formatter_class=raw_formatter,
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--tables", required=True, help="the folder of <table>.parquet inputs"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; default: show its first rows"
    )
    return parser


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--dataset",
        help="the name of the dataset; default: every dataset=<name> folder of the input",
    )
    parser.add_argument(
        "--input", required=True, help="a file, folder or glob of TAB-separated triples"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on an invalid line instead of quarantining it",
    )
    _add_target_options(parser)


def _add_target_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--target", required=True, help="a folder, or a JDBC URL")
    database_group = parser.add_argument_group(
        "database targets", f"The password is read from ${PASSWORD_ENV_VAR}."
    )
    database_group.add_argument("--user")
    database_group.add_argument(
        "--jdbc-option", nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    )
    database_group.add_argument(
        "--text-type",
        help="the SQL type of text columns in tables that the job creates",
    )


def _add_drawing_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--catalog", help="Parquet table of keep flags; default: the target's catalog"
    )
    parser.add_argument("--seed", type=int, default=0)
