"""Lexicon-based tagging, content-word filtering and lemmatization.

A word's tag is looked up in the resolved part-of-speech lexicon (one tag
per word form, independent of neighbouring words); unknown words are NN.

Two physical forms are used:

* Membership only (is this word a content word?): the bounded set of words
  with a non-content tag is inlined as a hash set (``INSET``) inside the
  row's expression, so no join and no shuffle are needed.
* Mapping (word -> tag, word -> lemma): words are exploded with their
  position, joined to the lookup table (broadcast when its size is checked
  small, shuffled otherwise) and, where a text is rebuilt, regrouped by the
  row's unique key.  The regroup reuses the key's hash partitioning when the
  input is already partitioned by it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions import patterns as P
from scrubline.functions.text import whitespace_tokens
from scrubline.operators.counting import ascii_tokens
from scrubline.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from scrubline.sources.wordlists import MAX_INLINE_WORDS, collect_word_list


def non_content_words(resolved_pos: DataFrame, content_tags: Sequence[str] = P.CONTENT_TAGS) -> DataFrame:
    """Words whose resolved tag is not a noun, adjective or verb tag."""
    return resolved_pos.where(~F.col("tag").isin(*content_tags)).select("word")


def content_words_column(text: Column, drop_words: Iterable[str]) -> Column:
    """Keep content words with padding: a single space, then
    each kept word followed by one space (' ' when none is kept)."""
    words = sorted(set(drop_words))
    tokens = whitespace_tokens(text)
    kept = F.filter(tokens, lambda w: ~w.isin(words)) if words else tokens
    joined = F.array_join(F.transform(kept, lambda w: F.concat(w, F.lit(" "))), "")
    return F.concat(F.lit(" "), joined)


def tag_words(words: DataFrame, resolved_pos: DataFrame, word_col: str = "word",
              max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``tag`` to a frame of words: lexicon tag, or NN when unknown."""
    lex = broadcast_if_small(resolved_pos.select(F.col("word").alias("_w"), F.col("tag")), max_broadcast_rows)
    out = words.join(lex, words[word_col] == lex["_w"], "left").drop("_w")
    return out.withColumn("tag", F.coalesce("tag", F.lit(P.DEFAULT_TAG)))


def positioned_words(df: DataFrame, key_cols: Sequence[str], text_col: str = "text",
                     keep: Sequence[str] = ()) -> DataFrame:
    """One row per word with its 0-based position among the text's tokens."""
    return df.select(*key_cols, *keep, F.posexplode(whitespace_tokens(text_col)).alias("position", "word"))


def keep_content_words(df: DataFrame, resolved_pos: DataFrame, text_col: str = "text",
                       key_cols: Sequence[str] | None = None,
                       max_inline: int = MAX_INLINE_WORDS) -> DataFrame:
    """Replace the text by its content words (nouns, adjectives, verbs).

    Uses the inlined drop set when it has at most ``max_inline`` words; a
    larger lexicon takes the join-and-regroup form, which needs ``key_cols``
    naming a unique key of ``df``.
    """
    drop = non_content_words(resolved_pos)
    try:
        words = collect_word_list(drop, "word", max_inline)
    except ValueError:
        if not key_cols:
            raise
        return _keep_content_words_joined(df, resolved_pos, text_col, list(key_cols))
    return df.withColumn(text_col, content_words_column(F.col(text_col), words))


def _keep_content_words_joined(df: DataFrame, resolved_pos: DataFrame, text_col: str,
                               key_cols: list[str]) -> DataFrame:
    others = [c for c in df.columns if c not in key_cols and c != text_col]
    tagged = tag_words(_exploded_outer(df, key_cols, text_col, others), resolved_pos)
    keep = F.when(F.col("tag").isin(*P.CONTENT_TAGS) & F.col("word").isNotNull(),
                  F.struct("position", F.concat("word", F.lit(" ")).alias("w")))
    rebuilt = _regroup(tagged, key_cols, others, keep, "", text_col)
    return rebuilt.withColumn(text_col, F.concat(F.lit(" "), text_col)).select(*df.columns)


def _exploded_outer(df: DataFrame, key_cols: list[str], text_col: str, carry: list[str]) -> DataFrame:
    return df.select(*key_cols, *carry,
                     F.posexplode_outer(whitespace_tokens(text_col)).alias("position", "word"))


def _regroup(words: DataFrame, key_cols: list[str], carry: list[str], entry: Column, sep: str,
             text_col: str) -> DataFrame:
    """Rebuild one text per key from (position, word) entries; NULL entries
    (dropped words, empty texts) vanish, an all-NULL group gives ''."""
    parts = F.array_sort(F.collect_list(entry))
    aggs = [F.any_value(c).alias(c) for c in carry]
    return (words.groupBy(*key_cols).agg(*aggs, parts.alias("_p"))
            .select(*key_cols, *carry, F.array_join(F.transform("_p", lambda e: e["w"]), sep).alias(text_col)))


def lemmatize(df: DataFrame, lookup: DataFrame, key_cols: Sequence[str], text_col: str = "text",
              max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Replace every word by its lemma (``lookup``: word -> lemma), keeping
    order; words without an entry stay.  ``key_cols`` must be a unique key
    of ``df``; when ``df`` is hash-partitioned by it, the regroup adds no
    shuffle."""
    key_cols = list(key_cols)
    others = [c for c in df.columns if c not in key_cols and c != text_col]
    lex = broadcast_if_small(lookup.select(F.col("word").alias("_w"), "lemma"), max_broadcast_rows)
    words = _exploded_outer(df, key_cols, text_col, others)
    joined = words.join(lex, words["word"] == lex["_w"], "left")
    entry = F.when(F.col("word").isNotNull(),
                   F.struct("position", F.coalesce("lemma", "word").alias("w")))
    return _regroup(joined, key_cols, others, entry, " ", text_col).select(*df.columns)


def lemma_words(words: DataFrame, lookup: DataFrame, word_col: str = "word",
                max_broadcast_rows: int = MAX_BROADCAST_ROWS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map a frame of words to the words of their lemmas (a lemma with inner
    ASCII white space gives several words), with the columns in ``keep``."""
    lex = broadcast_if_small(lookup.select(F.col("word").alias("_w"), "lemma"), max_broadcast_rows)
    joined = words.join(lex, words[word_col] == lex["_w"], "left")
    lemma = F.coalesce("lemma", word_col)
    return joined.select(F.explode(ascii_tokens(lemma)).alias("word"), *keep)
