"""The prefix index behind a viewer's search autocomplete."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.operators.layout.canvas import filter_placed
from triplescape.operators.numbering import top_n_per_group
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.shipping import register_pickle_by_value
from triplescape.runtime.skew import skew_lookup_join

register_pickle_by_value(__name__)

# Captures the rest of a word from its start or from any Han character, since Han text has no spaces between words.
_WORD_START_PATTERN = r"(?:^|(?<= )|(?=\p{IsHan}))(?=([^ ]+))"


def folded(text: str) -> str:
    """Normalise a name or query: apply NFKD, strip marks, lowercase, and replace non-alphanumerics with spaces."""
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFKD", text)
        if unicodedata.category(char)[0] != "M"
    )
    return "".join(
        char if unicodedata.category(char)[0] in "LN" else " "
        for char in unaccented.lower()
    )


def build_search_index(vertices: DataFrame, max_suggestions: int = 10) -> DataFrame:
    """Return (term, place, matches, id, name, size, x, y) for the largest placed vertices matching each term.

    A vertex's terms are all prefixes of the words in its `folded` name. Ties are broken by the lowest id. `matches`
    counts all vertices with the term. Both the count and the top-N selection are also applied map-side, before
    the shuffle, so a single-letter prefix costs no more than a rare word.
    """
    nodes = filter_placed(vertices).select("id", "name", "size", "x", "y")
    terms = _terms(nodes)
    counts = terms.groupBy("term").agg(F.count("*").alias("matches"))
    top_matches = top_n_per_group(
        terms, max_suggestions, order=[F.desc("size"), "id"], within=["term"]
    ).drop("size")
    return skew_lookup_join(
        materialize_to_parquet(top_matches.join(counts, "term")), nodes, "id"
    ).select("term", "place", "matches", *nodes.columns)


def _terms(nodes: DataFrame) -> DataFrame:
    """Return distinct (term, id, size) rows.

    Prefixes are deduplicated by sorting each name's tokens and skipping those shared with the previous token.
    """

    def normalise_names(names: pd.Series) -> pd.Series:
        return names.map(folded)

    # Spark has no Unicode normalisation, but only the few non-ASCII names need the Python UDF.
    is_ascii = F.octet_length("name") == F.length("name")
    ascii_nodes = nodes.where(is_ascii).withColumn(
        "name", F.regexp_replace(F.lower("name"), "[^a-z0-9]", " ")
    )
    non_ascii_nodes = nodes.where(~is_ascii).withColumn(
        "name", F.pandas_udf(normalise_names, "string")("name")
    )
    sorted_tokens = F.sort_array(
        F.regexp_extract_all("name", F.lit(_WORD_START_PATTERN))
    ).alias("stems")
    return (
        materialize_to_parquet(
            ascii_nodes.union(non_ascii_nodes).select("id", "size", sorted_tokens)
        )
        .selectExpr(
            "id",
            "size",
            "inline(arrays_zip(stems, array_prepend(stems, ''))) AS (stem, before)",
        )
        .selectExpr(
            "*",
            "explode(sequence(if(startswith(stem, before), length(before), 0), length(stem))) AS length",
        )
        .withColumn("term", F.left("stem", "length"))
        .where("NOT startswith(before, term)")
        .select("term", "id", "size")
    )
