"""Fill-in-the-middle (FIM) transformation for training left-to-right models, based on Bavarian et al. (2022).

Each text is split at two unit boundaries into a prefix, middle and suffix, and the middle is moved to the end. The
boundaries come from a single full match of `(unit)*`: the `regex` library captures every repetition of a group, so
the group's end positions give both the number of units and their offsets.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import partial
from itertools import permutations, product

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplescape.llm.common.batches import ColumnBatch, add_batch_columns
from triplescape.llm.common.corpus import doc_id, unwrap_columns, wrap_columns

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Texts are split only between units. A word includes its leading whitespace; trailing whitespace is its own unit.
WORD_UNIT_PATTERN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
LINE_UNIT_PATTERN = r"[^\n]*\n|[^\n]+"
CHARACTER_UNIT_PATTERN = r"(?s:.)"


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that start each part. They must not contain or overlap each other, so texts can be restored."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        sentinels = astuple(self)
        is_nested = any(a in b for a, b in permutations(sentinels, 2))
        if is_nested or any(
            b.startswith(a[i:])
            for a, b in product(sentinels, sentinels)
            for i in range(1, len(a))
        ):
            raise ValueError(
                f"the sentinels {sentinels} could be mistaken for each other"
            )


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: `percent` of the texts are transformed, and `suffix_first_percent` of those use the SPM format.

    `unit` is a regex that must never match the empty string, and whose consecutive matches must cover any text.
    """

    percent: int = 50
    suffix_first_percent: int = 50
    seed: int = 0
    unit: str = WORD_UNIT_PATTERN
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("percentages lie between 0 and 100")
        if regex.fullmatch(self.unit, ""):
            raise ValueError("a unit must not be empty")


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return every row of `documents` with its `text` in one of three formats.

    - `psm`: <P>prefix<S>suffix<M>middle;
    - `spm`: <S>suffix<P>prefix<M>middle;
    - `plain`: unchanged. Always used for texts that are null, empty or contain a sentinel.

    Adds or overwrites four columns: `n_units`, `form`, `prefix_chars` and `middle_chars`. The last two are lengths in
    code points and are null for the plain format. Other columns pass through. Any of the three parts may be empty.

    The format and both split points are derived from the SHA-256 of `<seed>:<doc_id>`, so the output is deterministic
    across task retries and duplicate rows; a null id is hashed as an empty string. Texts are never truncated. No
    shuffle is required, and empty input produces empty output.
    """
    sentinels = config.sentinels
    seed_hash = F.sha2(F.concat_ws("", F.lit(f"{config.seed}:"), doc_id()), 256)
    random_values = F.array(
        *(
            F.conv(seed_hash.substr(start, 8), 16, 10).cast("bigint")
            for start in (1, 9, 17, 25)
        )
    )
    find_split_points = partial(_cuts, units=regex.compile(f"((?>{config.unit}))*"))
    split_df = add_batch_columns(
        wrap_columns(documents, random_values.alias("draws")),
        find_split_points,
        "n_units bigint, low int, high int",
        drop=[],
    )

    text, low, high, random_values = map(F.col, ("text", "low", "high", "draws"))
    has_sentinel = (
        text.contains(sentinels.prefix)
        | text.contains(sentinels.suffix)
        | text.contains(sentinels.middle)
    )
    form = (
        F.when(
            (F.col("n_units") == 0)
            | (random_values[2] % 100 >= config.percent)
            | has_sentinel,
            PLAIN,
        )
        .when(random_values[3] % 100 < config.suffix_first_percent, SPM)
        .otherwise(PSM)
    )
    prefix = F.concat(F.lit(sentinels.prefix), F.left(text, low))
    middle = F.concat(F.lit(sentinels.middle), text.substr(low + 1, high - low))
    suffix = F.concat(F.lit(sentinels.suffix), F.substr(text, high + 1))
    is_transformed = F.col("form") != PLAIN
    result_df = split_df.withColumn("form", form).withColumns(
        {
            "text": _select_by_form(
                psm=F.concat(prefix, suffix, middle),
                spm=F.concat(suffix, prefix, middle),
            ),
            "prefix_chars": F.when(is_transformed, low).cast("bigint"),
            "middle_chars": F.when(is_transformed, high - low).cast("bigint"),
        }
    )
    return unwrap_columns(
        result_df, documents, "n_units", "form", "prefix_chars", "middle_chars"
    )


def restore_text(sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text using only the `text` and `form` columns produced by `fill_in_middle`."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return F.substring_index(
            F.substring_index("text", end_token, 1), start_token, -1
        )

    middle = F.substring_index("text", sentinels.middle, -1)
    return _select_by_form(
        psm=F.concat(
            extract_between(sentinels.prefix, sentinels.suffix),
            middle,
            extract_between(sentinels.suffix, sentinels.middle),
        ),
        spm=F.concat(
            extract_between(sentinels.prefix, sentinels.middle),
            middle,
            extract_between(sentinels.suffix, sentinels.prefix),
        ),
    )


def _select_by_form(psm: Column, spm: Column) -> Column:
    return (
        F.when(F.col("form") == PSM, psm)
        .when(F.col("form") == SPM, spm)
        .otherwise(F.col("text"))
    )


def _cuts(batch: pa.RecordBatch, units: regex.Pattern) -> ColumnBatch:
    """Return each text's unit count and the code point offsets of its two sampled split points."""
    rows = []
    for text, random_values in zip(
        batch["text"].fill_null("").to_pylist(), batch["draws"].to_pylist(), strict=True
    ):
        if (match := units.fullmatch(text)) is None:
            raise ValueError(
                f"{units.pattern} does not cover the text that starts with {text[:40]!r}"
            )
        boundaries = [0, *match.ends(1)]
        rows.append(
            (
                len(boundaries) - 1,
                *sorted(
                    boundaries[value % len(boundaries)] for value in random_values[:2]
                ),
            )
        )
    return dict(
        zip(("n_units", "low", "high"), map(list, zip(*rows, strict=True)), strict=True)
    )
