"""Operators over the keyed message store: re-cleaning, drift, merges."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions.text import clean_message_text, strip_whitespace
from scrubline.operators.cleaning import with_cleaned_text
from scrubline.runtime import materialize


def reclean(store: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Stored rows with text: id, old_text, new_text (one cleaning pass,
    possibly ''), changed."""
    rows = store.where(F.col("text").isNotNull()).select("id", F.col("text").alias("old_text"),
                                                         F.col("text").alias("new_text"))
    rows = with_cleaned_text(rows, stop_words, "new_text")
    return rows.withColumn("changed", F.col("new_text") != F.col("old_text"))


def _passes(text: Column, stop_words: list[str], most: int) -> Column:
    """Up to ``most`` cleaning passes over a text: the last text, how many
    passes changed it, and whether it is stable."""
    def step(state: Column, _) -> Column:
        after = F.transform(F.array(clean_message_text(state["text"], stop_words)), lambda new: F.struct(
            new.alias("text"), (state["passes"] + F.when(new == state["text"], 0).otherwise(1)).alias("passes"),
            (new == state["text"]).alias("stable")))[0]
        return F.when(state["stable"], state).otherwise(after)
    start = F.struct(text.alias("text"), F.lit(0).alias("passes"), F.lit(False).alias("stable"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, step)


def clean_to_fixed_point(texts: DataFrame, stop_words: Iterable[str], key: str = "id",
                         text_col: str = "text", block: int = 4096) -> DataFrame:
    """Apply cleaning passes until a pass returns its input unchanged.

    Returns key, text (stable result) and passes (number of passes that
    changed the text).  After one pass a text is a list of plain words that
    later passes rewrite independently.  So only the distinct words that the
    next pass still changes are cleaned further, ``block`` passes per round
    until all are stable, and the texts take their words' results.
    """
    stop_words = list(stop_words)
    first = with_cleaned_text(texts.where(F.col(text_col).isNotNull()).select(key, text_col), stop_words, text_col, "_next")
    first = materialize(first.select(F.monotonically_increasing_id().alias("_row"), key, F.col("_next").alias("_text"),
                                     (F.col("_next") != F.col(text_col)).cast("int").alias("_first")), "fixed_point")
    words = first.select("_row", F.posexplode(F.split("_text", " ")).alias("_pos", "_word"))
    active = words.select("_word").distinct().select("_word", F.col("_word").alias("_to"), F.lit(0).alias("_n"))
    done, most = [], 2
    while True:
        stepped = active.withColumn("_s", F.explode(F.array(_passes(F.col("_to"), stop_words, most))))
        stepped = materialize(stepped.select("_word", F.col("_s.text").alias("_to"), (F.col("_n") + F.col("_s.passes")).alias("_n"),
                                             F.col("_s.stable").alias("_stable")), "fixed_point")
        done.append(stepped.where("_stable").drop("_stable"))
        active, most = stepped.where("not _stable").drop("_stable"), block
        if active.isEmpty():
            break
    changed = reduce(DataFrame.unionByName, done).where("_n > 0")
    rows = words.join(changed, "_word", "left").groupBy("_row").agg(
        F.max(F.coalesce("_n", F.lit(0))).alias("_more"),
        F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("_to", "_word").alias("w")))).alias("_w"))
    text = F.array_join(F.filter(F.transform("_w", lambda e: e["w"]), lambda w: w != ""), " ")
    return first.join(rows, "_row").select(key, text.alias(text_col), (F.col("_first") + F.col("_more")).cast("int").alias("passes"))


def drift(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """Ids in both frames whose stored text differs from the fresh cleaned
    text (a NULL stored text counts as different)."""
    s = store.select("id", F.col("text").alias("stored_text"))
    n = fresh.select("id", F.col("text").alias("new_text"))
    return s.join(n, "id").where(~F.col("stored_text").eqNullSafe(F.col("new_text")))


def upsert(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge fresh rows into the store by id: fresh rows win (written now),
    ids only in the store keep their row unchanged, nothing is deleted."""
    s = store.select("id", "author_id", "text", "written_at")
    n = fresh.select("id", F.col("author_id").alias("_a"), F.col("text").alias("_t"), F.lit(True).alias("_new"))
    j = s.join(n, "id", "full_outer")
    is_new = F.col("_new").isNotNull()
    return j.select("id",
                    F.when(is_new, F.col("_a")).otherwise(F.col("author_id")).alias("author_id"),
                    F.when(is_new, F.col("_t")).otherwise(F.col("text")).alias("text"),
                    F.when(is_new, F.current_timestamp()).otherwise(F.col("written_at")).alias("written_at"))


def missing_messages(store: DataFrame, messages: DataFrame) -> DataFrame:
    """The ``messages`` (id, author_id, text) whose id the store lacks."""
    return messages.select("id", "author_id", "text").join(store.select("id"), "id", "left_anti")


def with_messages(store: DataFrame, messages: DataFrame) -> DataFrame:
    """The store with further messages, written now; its own rows stay as they are."""
    return store.unionByName(messages.withColumn("written_at", F.current_timestamp()))


def without_authors(store: DataFrame, messages: DataFrame, authors: Iterable[str]) -> DataFrame:
    """The store without anything that ``authors`` posted: rows that carry such an
    author_id, and rows whose record does, even where the stored row lost it.

    ``messages`` holds all records: id, author_id and key (text).  Ids of authors
    are compared without white space at their ends; NULL matches none."""
    gone = list(authors)

    def theirs(author: str) -> Column:
        return F.coalesce(strip_whitespace(F.col(author)).isin(gone), F.lit(False))
    erased = messages.where(theirs("author_id") | theirs("key")).select("id").distinct()
    return store.where(~theirs("author_id")).join(erased, "id", "left_anti").select(*store.columns)
