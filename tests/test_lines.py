"""Tests for the tab-separated triple format and text files."""

import gzip

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import create_df, create_lines_df, collect_sorted_rows
from triplescape.operators.triples import filter_invalid_lines, parse, to_lines


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text("ab \t\t\"'\\\N{SNOWMAN}", max_size=9), min_size=30, max_size=60)
)
@example(
    [
        "a\tb\tc",
        "a\tb\tc\td",
        "a\t\tc",
        "\tb\tc",
        "a\tb\t\tx",
        "a\tb\t",
        "a\tb\t\t",
        "a\tb",
        "",
        '"x"\tp\to\'y',
    ]
)
def test_every_line_is_parsed_or_reported_invalid(spark, texts):
    lines_df = create_lines_df(spark, texts)
    split_lines = [text.rstrip("\t").split("\t") for text in texts]
    expected_triples = [
        (line_id, *fields[:3])
        for line_id, fields in enumerate(split_lines)
        if len(fields) >= 3
    ]
    expected_invalid = [
        (line_id, texts[line_id])
        for line_id, fields in enumerate(split_lines)
        if len(fields) < 3
    ]
    assert (
        collect_sorted_rows(parse(lines_df).select("line_id", "s", "p", "o"))
        == expected_triples
    )
    assert (
        collect_sorted_rows(filter_invalid_lines(lines_df).select("line_id", "line"))
        == expected_invalid
    )


def test_serializes_only_triples_that_round_trip(spark):
    triples = [
        ("", "", "o"),
        ("s", "p", ""),
        ("s\t", "p", "o"),
        ("s", "p\n", "o"),
        ("s", "p", "o\r"),
        ("s", None, "o"),
    ]
    assert collect_sorted_rows(
        parse(to_lines(create_df(spark, "s string, p string, o string", triples)))
    ) == [("", "", "o")]
