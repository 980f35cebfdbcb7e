"""Small test tables covering edge cases. All rows, including the malformed ones, are synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from tests.support import arrow_table
from triplescape.sources import tables

NAN, INF = float("nan"), float("inf")
MAX_INT64 = 2**63 - 1


def _triple_lines():
    atlas_lines = [
        "subject\tpredicate\tobject",
        *["Ada\tknows\tBo"] * 3,
        "Ada\tknows\tBo\tignored\tfields",
        "Bo\tknows\tAda",
        "Bo\tknown_by\tAda",
        "Ada\tlikes\tAda",
        "ada\tknows\t ADA  ",
        "Zo\N{LATIN SMALL LETTER E WITH ACUTE}\tknows\tZOE\N{COMBINING ACUTE ACCENT}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}\tknows\t\N{GRINNING FACE}",
        '"quoted"\tit\'s\tback\\slash',
        "\tknows\tBo",
        "Bo\t\tAda",
        "Bo\tnote\t\tlate field",
        " \t \t ",
        "NULL\tnote\tNULL\t\t",
        "Ada\tborn\t1815",
        "Islet\tknows\tReef",
        "Ada\tis_a\tClass:Writer",
        "Ada\tis_a\tClass:Scholar",
        "Bo\tis_a\tClass:Writer",
        "Reel\tis_a\tClass:Film",
        "Class:Writer\tsubclass_of\tClass:Person",
        "Class:Person\tsubclass_of\tClass:Writer",
        *[f"place {n}\tpart_of\tplace {n + 1}" for n in range(9)],
        "place 0\tpart_of\tplace 6",
        "place 9\tpart_of\tplace 3",
        "place 9\tpart_of\tplace 9",
        *[
            f"twin {n}\ttrait\tvalue {value}"
            for n, count in enumerate((5, 5, 6, 7, 4))
            for value in range(count)
        ],
        *["", "\t\t\t", "one field", "two\tfields", "two\tfields\t", "two\tfields\t\t"],
    ]
    other_datasets = {
        "": ["Ada\tknows\tBo", "Bo\tborn\t1815"],
        "a/b=c %41 \N{SNOWMAN}": [
            "Ada\tknows\tBo",
            "\N{BYTE ORDER MARK}Ada\tknows\tCy",
        ],
        "007": ["me\tlikes\tme"],
        "muted": ["x\tborn\ty"],
        "broken": ["nothing\tvalid"],
    }
    rows = [("atlas", line) for line in atlas_lines] + [
        (name, line) for name, lines in other_datasets.items() for line in lines
    ]
    return [
        (7 * n - 50, dataset, f"part {n % 2}.tsv", line)
        for n, (dataset, line) in enumerate(rows)
    ]


def _triple_changes():
    base_time = datetime(2024, 3, 1, 12, tzinfo=UTC)

    def change(
        change_id, op, triple, offset_minutes, delay=timedelta(0), dataset="atlas"
    ):
        event_time = (
            None
            if offset_minutes is None
            else base_time + timedelta(minutes=offset_minutes)
        )
        return (
            change_id,
            dataset,
            op,
            *triple,
            event_time,
            (event_time or base_time) + delay,
        )

    existing_triple = ("Ada", "knows", "Bo")
    new_triple = ("Reel", "knows", "far out")
    return [
        *[change(1, "delete", existing_triple, 60)] * 5,
        change(2, "add", existing_triple, 0, timedelta(days=40)),
        change(4, "add", new_triple, 5, timedelta(hours=1)),
        change(3, "delete", new_triple, 5, timedelta(hours=1, microseconds=1)),
        change(5, "add", ("", "", ""), -0.01, timedelta(hours=-3), dataset="no lines"),
        change(6, "delete", ("never", "was", "there"), 7),
        change(7, "add", ("Ada", "born", "1816"), 10**6),
        change(8, "ADD", existing_triple, 900),
        *[change(9, None, existing_triple, 900)] * 2,
        change(10, "add", ("Ada", None, "Bo"), 900),
        change(11, "add", existing_triple, None),
    ]


def _stored_graph():
    rng = random.Random(1)
    vertices = [
        (-MAX_INT64 - 1, "Ada", 30.0, 1000.0, 1000.0),
        (MAX_INT64, "Bo", 10.0, 1080.0, 1000.0),
        (-3, "Reel", 10.0, 1000.0, 1000.0),
        (0, "Class:Film", 10.5, 16000.0, 512000.0),
        (1, "", 10.0, -0.0, 0.0),
        (2, "tab\there", 10.0, 0.0, -0.0),
        (3, "far out", 10.0, -4e6, 9e9),
        (4, "unplaced", 11.0, None, None),
        (5, "half placed", 11.0, 5.0, NAN),
        (6, "no size", NAN, 700.0, 700.0),
        (7, "endless", INF, INF, 3.0),
        (8, "giant", 9000.0, 30000.0, 9000.0),
        (9, "\N{BYTE ORDER MARK}hollow", -4.0, 1010.0, 1000.0),
        (10, "hermit", 0.0, None, 4.0),
        (11, "place 3", 5.0, 256000.0, 256000.0),
        *[(20 + n, f"stacked {n}", 10.0, 2000.0, 2000.0) for n in range(13)],
        *[
            (40 + n, f"chain {n}", 10 + n % 3, rng.uniform(0, 5e5), rng.uniform(0, 5e5))
            for n in range(9)
        ],
    ]
    ada, bo = -MAX_INT64 - 1, MAX_INT64
    edges = [
        (ada, bo),
        (ada, bo),
        (bo, ada),
        (ada, ada),
        (-3, 0),
        (-3, ada),
        (-3, bo),
        (0, 1),
        (1, 2),
        (2, 3),
    ]
    edges += [
        (4, ada),
        (4, 3),
        (5, 4),
        (6, 5),
        (7, 6),
        (9, 8),
        (999, ada),
        (bo, 999),
        (10, 999),
        (999, 11),
    ]
    edges += [(20 + n, ada) for n in range(11)] + [(40 + n, 41 + n) for n in range(8)]
    edges += [(20 + a, 20 + b) for a in range(4) for b in range(a)]
    return vertices, [
        (src, (5, 5, 6, 77)[n % 4], dst) for n, (src, dst) in enumerate(edges)
    ]


def _drawn_edges():
    linestrings = [
        "LINESTRING(0 0,1600 800)",
        "LINESTRING(0 0,1600 800)",
        "LINESTRING(1600 800,-0.0 0e0)",
        "LINESTRING(0 800,1.6E3 +0)",
        "LINESTRING(500 450,500 450)",
        "LINESTRING(400 -100,400. 900)",
        "LINESTRING(-50 500,2000 500)",
        "LINESTRING(300 500,500 300)",
        "LINESTRING(300 499,499 300)",
        "LINESTRING(.5 .25,3000 4000)",
        "LINESTRING(5000 5000,6000 5000)",
        "LINESTRING(NaN NaN,1 1)",
        "LINESTRING(1e999 0,1 1)",
        "LINESTRING(1 1, 2 2)",
        "LINESTRING(1 1,2 2)\n",
        "LINESTRING(1d 1,0x2 2)",
        "LINESTRING(1 1,2 2,3 3)",
        "",
    ]
    names = ["Ada", "Bo", "Reel", "gone", ""]
    rows = [
        ("atlas", n % 3, n % 4, names[n % 5], names[n % 4], 10.0, 11.0, "", wkt)
        for n, wkt in enumerate(linestrings)
    ]
    return rows + [
        (dataset, 1, 2, "a", "b", 10.0, NAN, "", linestrings[0])
        for dataset in ("", "flat", "no canvas")
    ]


def _excerpts():
    vertices = [
        (1, 1, "alone and off the canvas", 10.0, -5.0, 9000.0),
        (2, 2, "touching", 10.0, 100.0, 100.0),
        (3, 2, "touched", 15.0, 130.0, 140.0),
        (4, 2, "on the same point", 10.0, 100.0, 100.0),
        (5, 2, "overlapping", 20.0, 110.0, 90.0),
        (6, 2, "unusable", 10.0, NAN, 1.0),
        (-7, -3, "a", 12.0, 1000.0, 3000.0),
        (8, -3, "b", 12.0, 3500.0, 200.0),
        (9, 4, "nothing usable", INF, 1.0, 1.0),
    ]
    edges = [
        (2, 2, 3),
        (2, 2, 5),
        (2, 5, 2),
        (2, 5, 5),
        (2, 2, 6),
        (2, 3, 8),
        (-3, -7, 8),
        (-3, -7, 8),
        (1, 2, 4),
    ]
    return vertices, edges


def _all_tables():
    vertices, encoded_triples = _stored_graph()
    excerpt_vertices, excerpt_edges = _excerpts()
    rows_by_table = {
        tables.TRIPLE_LINES: _triple_lines(),
        tables.TRIPLE_CHANGES: _triple_changes(),
        tables.PREDICATE_CATALOG: [
            ("atlas", "born", 4, 1),
            *[("atlas", "born", 5, 0)] * 2,
            ("atlas", "knows", None, -1),
            ("atlas", "knows", 2, 3),
            ("atlas", "Knows", 2, 0),
            ("atlas", "likes", 2, None),
            ("atlas", "forgotten", 2, None),
            ("atlas", None, 2, 0),
            ("muted", "born", 1, 0),
            *[("broken", None, None, None)] * 2,
        ],
        tables.CANVAS_META: [
            ("atlas", 1600, 700),
            *[("atlas", 900, 800)] * 2,
            ("flat", 9, 0),
            ("", 8, 8),
            ("undrawn", 5, 5),
        ],
        tables.DRAWN_EDGES: _drawn_edges(),
        tables.VERTICES: vertices,
        tables.PREDICATE_IDS: [(5, "knows"), (6, "is_a"), (8, "unused")],
        tables.ENCODED_TRIPLES: encoded_triples,
        tables.EXCERPT_VERTICES: excerpt_vertices,
        tables.EXCERPT_EDGES: excerpt_edges,
    }
    return {
        table.name: arrow_table(table.columns, rows)
        for table, rows in rows_by_table.items()
    } | {
        "customer": arrow_table(
            "c_name string, c_nationkey int, c_mktsegment string",
            [
                ("Cy", 0, "TOYS"),
                ("Di", 9, ""),
                (None, 0, "TOYS"),
                ("Ed", None, None),
                ("line\nbreak", 0, "TOYS"),
            ],
        ),
        "supplier": arrow_table(
            "s_suppkey bigint, s_name string, s_nationkey int",
            [(1, "Firm", 0), (2, "", 0)],
        ),
        "nation": arrow_table(
            "n_nationkey int, n_name string, n_regionkey int",
            [(0, "NORTH", 0), (1, "SOUTH", 4)],
        ),
        "region": arrow_table("r_regionkey int, r_name string", [(0, "WORLD")]),
        "lineitem": arrow_table(
            "l_partkey bigint, l_suppkey bigint",
            [(7, 1), (7, 1), (None, 1), (7, None), (7, 2)],
        ),
    }


def write_edge_case_tables(output_dir):
    for name, table in _all_tables().items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return output_dir


def write_empty_tables(output_dir):
    for name, table in _all_tables().items():
        pq.write_table(table[:0], f"{output_dir}/{name}.parquet")
    return output_dir
