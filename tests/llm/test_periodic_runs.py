"""Tests for periodic run detection against a brute-force comparison at every lag. The repetitive texts are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    sort_rows,
    create_df_with_conflicting_columns,
    words,
)
from tests.support import create_df
from triplescape.llm import periodic_runs
from triplescape.llm.common.words import EncodedWords
from triplescape.llm.periodic_runs import (
    PeriodicityRule,
    collapse_runs,
    find_periodic_runs,
)
from triplescape.llm.queries import periodic_run_report

# Hypothesis strategy for strings with nested repetitions.
NESTED_REPEATS = st.recursive(
    st.text("abc", max_size=3),
    lambda children: st.builds(
        lambda parts, repeats: ("".join(parts) * repeats)[:600],
        st.lists(children),
        st.integers(1, 7),
    ),
)


def detect_runs(texts, rule=PeriodicityRule()):
    return find_periodic_runs(
        EncodedWords(pa.array([" ".join(text) for text in texts], pa.string())), rule
    )


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(NESTED_REPEATS, max_size=4), st.integers(0, 30), st.integers(3, 5))
def test_runs_match_brute_force(texts, min_words, min_repeats):
    expected = [
        brute_force.periodic_runs(list(text), min_words, min_repeats) for text in texts
    ]
    assert detect_runs(texts, PeriodicityRule(min_words, min_repeats)) == expected


def test_detects_periods_without_unique_short_ngrams():
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [fibonacci[-1] * 4, thue_morse * 4, (thue_morse * 4)[1:]]
    assert detect_runs(texts) == [
        brute_force.periodic_runs(list(text)) for text in texts
    ]
    assert detect_runs(texts[1:]) == [[(0, 8192, 2048)], []]


def test_detects_each_period_at_minimum_run_length_but_not_below():
    for period in range(1, 200):
        length = max(6, 4 * period)
        run = [f"w{i % period}" for i in range(length)]
        assert detect_runs([["x", *run, "y"], run[:-1], run]) == [
            [(1, length, period)],
            [],
            [(0, length, period)],
        ]


def test_long_run_is_extended_only_once(monkeypatch):
    extended_periods = []
    original_extended = periodic_runs._extended
    monkeypatch.setattr(
        periodic_runs,
        "_extended",
        lambda *args: extended_periods.append(args[2]) or original_extended(*args),
    )
    texts = [["0"] * 300_000, words(1000, "loop") * 300]
    assert detect_runs(texts) == [[(0, 300_000, 1)], [(0, 300_000, 1000)]]
    assert extended_periods == [1, 1000]


def test_collapses_runs_to_one_period_and_preserves_other_text(spark):
    cases = [
        ("  So:\tno no no no no no\nway ", "  So:\tno\nway "),
        ("no no no no no NO", None),
        ("a b\na b\na b\na b\na\n", "a b\n"),
        ("x x x x x x y " * 4 + "z", "x y z"),
    ]
    documents_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text) for doc_id, (text, _) in enumerate(cases)],
    )
    actual = sorted(collapse_runs(documents_df).collect())
    assert [row.text for row in actual] == [
        collapsed or text for text, collapsed in cases
    ]
    assert [(row.n_words, row.n_removed_words) for row in actual] == [
        (8, 5),
        (6, 0),
        (9, 7),
        (29, 26),
    ]
    assert actual[3].runs == [(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)]


def test_collapse_runs_preserves_edge_case_rows_and_extra_columns(spark, tiny_slices):
    *rows_without_runs, (periodic_doc_id, _) = rows = edge_case_documents()
    actual_df = collapse_runs(
        create_df_with_conflicting_columns(
            spark, DOCUMENTS_SCHEMA, rows
        ).withColumnRenamed("kept", "Runs")
    )
    expected_df = create_df_with_conflicting_columns(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows_without_runs, (periodic_doc_id, "a b\n \n \n# <&> |")],
    ).drop("n_words", "kept")
    assert actual_df.columns == [
        *expected_df.columns,
        "n_words",
        "runs",
        "n_removed_words",
    ]
    assert sort_rows(actual_df.select(expected_df.columns).collect()) == sort_rows(
        expected_df.collect()
    )
    assert collapse_runs(create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []


def test_report_compares_exponents_exactly_and_picks_first_run_on_ties(
    spark, sample_tables
):
    near_tie_words = [*(words(1200, 1) * 5)[:4801], "|", *(words(1100, 2) * 5)[:4401]]
    documents = [
        *edge_case_documents(),
        (20, " ".join(near_tie_words)),
        (21, "a b " * 6 + "c " * 6),
    ]
    documents += sample_tables.rows("SELECT doc_id + 100, text FROM documents")
    report = periodic_run_report(
        create_df(spark, DOCUMENTS_SCHEMA, documents)
    ).collect()
    expected = [
        brute_force.periodic_run_report(doc_id, brute_force.words_of(text))
        for doc_id, text in documents
    ]
    assert sort_rows(report) == sort_rows(expected)
    assert {row.doc_id: row.period for row in report if row.doc_id in (20, 21)} == {
        20: 1100,
        21: 2,
    }


def test_rejects_min_repeats_of_two():
    with pytest.raises(ValueError):
        PeriodicityRule(min_repeats=2)
