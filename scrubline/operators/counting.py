"""Word splitting and counting.

Counts are plain ``groupBy().count()`` aggregations: Spark combines them
partially inside each task before the shuffle, so frequent words (and hot
authors) never concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASCII_SPACES = " \t\n\x0b\x0c\r"


def ascii_tokens(c: Column | str) -> Column:
    """Split on runs of ASCII white space only; blank text gives []."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(F.translate(c, _ASCII_SPACES, " " * len(_ASCII_SPACES)))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " +"))


def tokenize_words(df: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word: the text split on runs of ASCII white space only,
    empty pieces dropped.  Unicode spaces do not split."""
    return df.where(F.col(text_col).isNotNull()).select(*keep, F.explode(ascii_tokens(text_col)).alias("word"))


def space_words(df: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per space-separated word of a cleaned text (no empty words)."""
    words = F.filter(F.split(F.col(text_col), " "), lambda w: w != "")
    return df.where(F.col(text_col).isNotNull()).select(*keep, F.explode(words).alias("word"))


def count_words(words: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each distinct word (exact, case-sensitive)."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def word_count(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Word count of raw texts, with ASCII-white-space splitting."""
    return count_words(tokenize_words(df, text_col))


def cleaned_word_count(df: DataFrame, text_col: str = "text", by: tuple[str, ...] = ()) -> DataFrame:
    """Word count of cleaned texts, optionally per group (e.g. author)."""
    return count_words(space_words(df, text_col, by), by)


def vocabulary_size(df: DataFrame, by: str, text_col: str = "text") -> DataFrame:
    """Per group: distinct words and total word occurrences.

    Counted in two aggregation levels (group+word, then group), both partial,
    so a group with a huge share of the rows is combined map-side.
    """
    per_word = cleaned_word_count(df, text_col, (by,))
    return per_word.groupBy(by).agg(F.count(F.lit(1)).alias("distinct_words"),
                                    F.sum("count").alias("total_words"))

