"""Small test corpora. All texts, labels and insults are synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    component count digest doc_key draw features host ids kept key label length n_words node offset others path
    payload row rows score shard size start starts terms
""".split()

_SYLLABLES = (
    "ka lo mi ren tu sa vel dor in esh pra nu ol gi bet cha wen ru fa zi".split()
)
_FUNCTION_WORDS = "the of and a to in is it".split()


def words(count, seed):
    """Generate random prose-like words, about a third of which are function words."""
    rng = random.Random(seed)

    def random_word():
        if rng.random() < 1 / 3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + rng.choice(
            [*[""] * 8, ",", "."]
        )

    return [random_word() for _ in range(count)]


def random_text(count, seed):
    return " ".join(words(count, seed))


def apply_random_edits(original_words, n_edits, seed):
    """Randomly replace, delete or insert words and return the result as a string."""
    rng = random.Random(seed)
    edited_words = list(original_words)
    for i in range(n_edits):
        position = rng.randrange(len(edited_words))
        edited_words[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{i}"
        ] * rng.choice([0, 1, 1])
    return " ".join(edited_words)


def edge_case_documents():
    """Return rows with nulls, blanks, unusual whitespace and Unicode, a very long text, and duplicate ids and rows."""
    unicode_text = "\u0130STANBUL \u00a0Stra\u00dfe\x0bA\x0cb\r\nc\x1fd \U0001f600e\u0301\x00 J\u030c it's <|endoftext|> 1234"
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (4, unicode_text),
        (5, "one"),
        (6, "ONE"),
        (7, random_text(30_000, 7)),
        (8, "x" * 5000),
        (9, random_text(80, 9)),
        (9, random_text(80, 9)),
        (9, random_text(80, 10)),
        (None, random_text(80, 9)),
        (None, random_text(80, 11)),
        (None, None),
        (-(2**63), "a b a b a b\n\na b a b a b\n \n \n# <&> |"),
    ]


def create_df_with_conflicting_columns(spark, schema, rows):
    return create_df(spark, schema, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
