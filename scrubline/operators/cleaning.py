"""DataFrame -> DataFrame cleaning steps of the live job."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions.text import clean_message_text, whitespace_tokens
from scrubline.operators.joins import broadcast_if_small


def transform_text(df: DataFrame, fn: Callable[[Column], Column], text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by ``fn(text_col)``, keeping every other column."""
    return df.withColumn(text_col, fn(F.col(text_col)))


def drop_empty_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Keep rows whose text is neither NULL nor the empty string (no trim)."""
    return df.where(F.col(text_col) != "")


def with_cleaned_text(df: DataFrame, stop_words: Iterable[str], text_col: str = "text",
                      out_col: str | None = None) -> DataFrame:
    """Add (or replace) the cleaned text, evaluating the cleaner once.

    A filter on a computed column would otherwise be rewritten by the
    optimizer into a second copy of the whole cleaning expression; passing
    the value through a one-element explode keeps a single evaluation.
    """
    out_col = out_col or text_col
    cleaned = clean_message_text(F.col(text_col), stop_words)
    keep = [F.col(c) for c in df.columns if c != out_col]
    out = df.select(*keep, F.explode(F.array(cleaned)).alias(out_col))
    order = df.columns if out_col in df.columns else df.columns + [out_col]
    return out.select(*order)


def clean_messages(df: DataFrame, stop_words: Iterable[str], text_col: str = "text") -> DataFrame:
    """The live job's cleaning as a batch or streaming step: remove noise,
    expand abbreviations, remove stop words, then drop rows whose text is
    NULL or empty.  Other columns pass through unchanged."""
    return drop_empty_text(with_cleaned_text(df, stop_words, text_col), text_col)


def kept_flag(df: DataFrame, stop_words: Iterable[str], text_col: str = "text",
              flag_col: str = "kept") -> DataFrame:
    """Add a Boolean: does the row survive cleaning (all rows are kept)."""
    out = with_cleaned_text(df, stop_words, text_col, "_cleaned")
    return out.withColumn(flag_col, F.coalesce(F.col("_cleaned") != "", F.lit(False))).drop("_cleaned")


def remove_stop_words_joined(df: DataFrame, stop_words: DataFrame, key_cols: list[str],
                             text_col: str = "text") -> DataFrame:
    """Stop-word removal for word lists too large to inline in an expression.

    Words are exploded with their positions, joined with the list (broadcast
    when its size check allows, shuffled otherwise), and the kept ones are
    regrouped by ``key_cols``, which must be a unique key of ``df``.  Gives
    the same text as ``functions.text.remove_stop_words``; NULL stays NULL.
    """
    others = [c for c in df.columns if c not in key_cols and c != text_col]
    words = df.select(*key_cols, *others, F.col(text_col).isNull().alias("_null"),
                      F.posexplode_outer(whitespace_tokens(text_col)).alias("_pos", "_w"))
    stop = broadcast_if_small(stop_words.select(F.col("word").alias("_w")).distinct()
                              .withColumn("_stop", F.lit(True)))
    marked = words.join(stop, "_w", "left")
    entry = F.when(F.col("_w").isNotNull() & F.col("_stop").isNull(), F.struct("_pos", "_w"))
    grouped = marked.groupBy(*key_cols).agg(*[F.any_value(c).alias(c) for c in others],
                                            F.max("_null").alias("_null"),
                                            F.array_sort(F.collect_list(entry)).alias("_p"))
    text = F.when(~F.col("_null"), F.array_join(F.transform("_p", lambda e: e["_w"]), " "))
    return grouped.select(*key_cols, *others, text.alias(text_col)).select(*df.columns)
