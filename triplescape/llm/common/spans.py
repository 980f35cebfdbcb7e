"""Remove word spans (start, length) from a text while preserving the formatting of the rest."""

from __future__ import annotations

import re
from collections.abc import Iterable

from triplescape.llm.common.words import WORD_PATTERN

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans."""
    merged: list[list[int]] = []
    for start, length in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], start + length)
        else:
            merged.append([start, start + length])
    return [(start, end - start) for start, end in merged]


def cut_out(text: str | None, spans: list[Span]) -> str | None:
    """Remove `spans` from `text`. The spans must already be merged with `merge_spans`.

    Only one of the two whitespace separators around a span is kept: the one at the start or end of the text, if
    any, otherwise the one with more line breaks.
    """
    if not spans:
        return text
    parts = re.split(f"({WORD_PATTERN})", text)
    for start, length in spans:
        first, last = 2 * start, 2 * (start + length)
        keep_trailing = start and (
            last == len(parts) - 1 or parts[last].count("\n") > parts[first].count("\n")
        )
        parts[first : last + 1] = [parts[last if keep_trailing else first]] + [""] * (
            last - first
        )
    return "".join(parts)
