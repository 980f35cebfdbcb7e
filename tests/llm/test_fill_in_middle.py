"""Tests for the fill-in-the-middle (FIM) transform and its inverse.

The production config is checked against its reference SQL in `test_queries`.
"""

import hashlib
import random
import re
from collections import Counter
from dataclasses import astuple

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    sort_rows,
    create_df_with_conflicting_columns,
)
from tests.support import create_df
from triplescape.llm.fill_in_middle import (
    CHARACTER_UNIT_PATTERN,
    LINE_UNIT_PATTERN,
    InfillingConfig,
    Sentinels,
    fill_in_middle,
    restore_text,
)

ADDED_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars"]


def expected_row(doc_id, text, settings):
    units = re.findall(settings.unit, text or "")
    digest = hashlib.sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or hash_values[2] % 100 >= settings.percent
        or any(token in text for token in astuple(settings.sentinels))
    ):
        return doc_id, text, len(units), "plain", None, None, text
    low, high = sorted(value % (len(units) + 1) for value in hash_values[:2])
    parts = {
        "p": "".join(units[:low]),
        "s": "".join(units[high:]),
        "m": "".join(units[low:high]),
    }
    sentinels = dict(zip(parts, astuple(settings.sentinels), strict=True))
    form = "spm" if hash_values[3] % 100 < settings.suffix_first_percent else "psm"
    output = "".join(sentinels[part] + parts[part] for part in form)
    return doc_id, output, len(units), form, len(parts["p"]), len(parts["m"]), text


@pytest.mark.parametrize(
    "settings",
    [
        InfillingConfig(percent=90, seed=42),
        InfillingConfig(percent=100, unit=CHARACTER_UNIT_PATTERN),
        InfillingConfig(
            unit=LINE_UNIT_PATTERN,
            sentinels=Sentinels("<|before|>", "<|after|>", "\U0001f573"),
        ),
    ],
    ids=["words", "characters", "lines"],
)
def test_matches_reference_and_round_trips(spark, tiny_slices, settings):
    rng = random.Random(0)
    fragments = [
        *"<<PSM>> \n\t\r\x0b\x1c \u0085\x00\U0001f600",
        "é",
        "word",
        "<S",
        "M>",
    ]
    rows = edge_case_documents() + [
        (id, "".join(rng.choices(fragments, k=id % 40))) for id in range(100, 700)
    ]
    documents = create_df_with_conflicting_columns(
        spark, DOCUMENTS_SCHEMA, rows
    ).withColumnsRenamed({"kept": "form", "start": "low"})
    result_df = fill_in_middle(documents, settings)
    assert result_df.columns == [*documents.drop("form").columns, *ADDED_COLUMNS]
    result_df = result_df.filter("low = 'extra'").select(
        "doc_id", "text", *ADDED_COLUMNS, restore_text(settings.sentinels)
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        expected_row(*row, settings) for row in rows
    )


def test_handles_millions_of_units_and_trailing_spaces(spark):
    rows = [(1, "a " * 2_000_000), (2, "b" + " " * 2_000_000)]
    settings = InfillingConfig(percent=100)
    result_df = fill_in_middle(
        create_df(spark, DOCUMENTS_SCHEMA, rows), settings
    ).withColumn("restored", restore_text())
    assert sorted(result_df.collect()) == [expected_row(*row, settings) for row in rows]


def test_forms_follow_configured_rates_and_depend_on_seed(spark):
    documents = spark.range(5000).selectExpr("id AS doc_id", "'one two three' AS text")
    first, second = (
        fill_in_middle(documents, InfillingConfig(60, 25, seed)).collect()
        for seed in (1, 2)
    )
    assert Counter(row.form for row in first) == pytest.approx(
        {"plain": 2000, "psm": 2250, "spm": 750}, abs=120
    )
    assert {row.prefix_chars for row in first} == {
        None,
        0,
        3,
        7,
        13,
    } and first != second


def test_raises_when_unit_pattern_does_not_cover_text(spark):
    with pytest.raises(Exception, match="does not cover"):
        fill_in_middle(
            create_df(spark, DOCUMENTS_SCHEMA, [(1, "two words")]),
            InfillingConfig(unit=r"\w+"),
        ).collect()


@pytest.mark.parametrize(
    "make",
    [
        lambda: InfillingConfig(percent=101),
        lambda: InfillingConfig(unit="a*"),
        lambda: Sentinels(middle="<P>"),
        lambda: Sentinels(middle=""),
        lambda: Sentinels(middle="##"),
    ],
)
def test_rejects_invalid_config(make):
    with pytest.raises(ValueError):
        make()
