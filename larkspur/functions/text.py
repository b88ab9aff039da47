"""Tokenizing and cleaning text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator between lower-cased words: any run of characters outside ASCII letters,
# digits and underscore (the ASCII meaning of the regex class \W).
NON_WORD_RUN = "[^A-Za-z0-9_]+"

# Unicode general category C: control, format, surrogate, private use, unassigned.
INVISIBLE = r"\p{C}"


def split_keep_leading(col: Column, separator: str) -> Column:
    """Split ``col`` at every match of the regex ``separator`` the way line-oriented text
    tools do: empty tokens between separators and before a leading separator are kept,
    trailing empty tokens are dropped, an empty string gives one empty token, and a
    non-empty string made only of separators gives no token. ``separator`` is one character
    or character class, with or without a ``+``."""
    char = separator.removesuffix("+")
    # Tried once per run of separators and never backtracked, so long runs cost linear time.
    stripped = F.regexp_replace(col, f"(?<!{char}){char}++\\z", "")
    return (F.when(col == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, separator, -1)))


def space_tokens(col: Column) -> Column:
    """Tokens cut at every single U+0020 space, case and punctuation kept."""
    return split_keep_leading(col, " ")


def word_tokens(col: Column) -> Column:
    """Lower-cased word tokens split on runs of non-word characters. Splitting comes first
    and lower-casing second, so non-ASCII letters always act as separators."""
    return F.transform(split_keep_leading(col, NON_WORD_RUN), lambda t: F.lower(t))


def strip_invisible(col: Column) -> Column:
    """Remove every character of Unicode category C (tabs, line breaks, zero-width and
    byte-order marks included); no-break and ordinary spaces stay."""
    return F.regexp_replace(col, INVISIBLE, "")


def tokenize(df: DataFrame, col: str = "value", mode: str = "words", drop_empty: bool = False,
             out: str = "word") -> DataFrame:
    """One row per token of ``col``: ``mode="words"`` gives lower-cased word tokens,
    ``mode="spaces"`` tokens cut at single spaces. Empty tokens are kept unless
    ``drop_empty``."""
    splitter = {"words": word_tokens, "spaces": space_tokens}[mode]
    tokens = df.select(F.explode(splitter(F.col(col))).alias(out))
    return tokens.where(F.col(out) != "") if drop_empty else tokens
