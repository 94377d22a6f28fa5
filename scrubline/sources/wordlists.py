"""Word lists read from tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.text import strip_whitespace

# Most entries a word list may have to be used as an in-expression set.
MAX_INLINE_WORDS = 100_000


def load_stop_words(stop_words: DataFrame, col: str = "word") -> DataFrame:
    """Clean set of stop words: entries trimmed of white space at both ends;
    NULL, empty and blank entries dropped; one row per distinct word."""
    w = strip_whitespace(F.col(col)).alias("word")
    return stop_words.select(w).where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def collect_word_list(words: DataFrame, col: str = "word",
                      max_words: int = MAX_INLINE_WORDS) -> list[str]:
    """Bring a bounded word list to the driver for use inside expressions.

    Raises ValueError when the list has more than ``max_words`` entries, so a
    wrong table can never pull an unbounded result through the driver.
    """
    rows = words.select(col).limit(max_words + 1).collect()
    if len(rows) > max_words:
        raise ValueError(f"word list has more than {max_words} entries")
    return [r[0] for r in rows]


def stop_word_list(stop_words: DataFrame, col: str = "word") -> list[str]:
    """The cleaned stop-word set as a sorted Python list of any length."""
    return sorted(r["word"] for r in load_stop_words(stop_words, col).collect())
