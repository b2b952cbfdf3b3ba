"""Text features: tokens and word n-grams as Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.columns import col_of

# Default stop words removed before n-grams are formed.
DEFAULT_STOP_WORDS = ("the", "a", "an", "and", "of", "in", "to", "again")

# A token is a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(text: str | Column, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> Column:
    """Lowercased tokens with stop words removed, in text order."""
    toks = F.regexp_extract_all(F.lower(col_of(text)), F.lit(TOKEN_PATTERN), 0)
    stop = F.array(*[F.lit(w) for w in stop_words]) if stop_words else None
    if stop is None:
        return toks
    return F.filter(toks, lambda t: ~F.array_contains(stop, t))


def ngrams(toks: str | Column, max_n: int = 3, min_n: int = 1) -> Column:
    """Every n-gram (min_n..max_n) of consecutive tokens, joined by single spaces."""
    toks = col_of(toks)

    def gram_at(n: int):
        return lambda i: F.array_join(F.slice(toks, i, n), " ")

    parts = []
    for n in range(min_n, max_n + 1):
        starts = F.sequence(F.lit(1), F.size(toks) - n + 1)
        grams = F.transform(starts, gram_at(n))
        parts.append(F.when(F.size(toks) >= n, grams).otherwise(F.array().cast("array<string>")))
    return F.concat(*parts)
