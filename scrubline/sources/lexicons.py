"""Lexicon tables: part-of-speech counts and the lemma dictionary, reduced
to the one-entry-per-key form the lexical operators look up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.patterns import DEFAULT_TAG


def resolve_pos_lexicon(pos_lexicon: DataFrame) -> DataFrame:
    """One row per word form: the tag with the largest freq (ties to the tag
    first in code-point order) and the number of distinct tags."""
    best = F.min(F.struct(F.negative("freq").alias("nf"), F.col("tag").alias("tag")))
    return (pos_lexicon.groupBy("word")
            .agg(best["tag"].alias("tag"), F.count_distinct("tag").cast("int").alias("candidates")))


def resolve_lemma_lexicon(lemma_lexicon: DataFrame) -> DataFrame:
    """One row per (word, pos): the shortest lemma (ties to the first in
    code-point order) and the number of distinct lemmas."""
    best = F.min(F.struct(F.length("lemma").alias("n"), F.col("lemma").alias("lemma")))
    return (lemma_lexicon.groupBy("word", "pos")
            .agg(best["lemma"].alias("lemma"), F.count_distinct("lemma").cast("int").alias("candidates")))


def lemma_lookup(resolved_pos: DataFrame, resolved_lemma: DataFrame) -> DataFrame:
    """word -> lemma for every word whose lemma entry applies.

    A word is looked up as a verb when its tag contains 'v' or 'V' and as a
    noun otherwise (unknown words are tagged NN).  Entries of other parts of
    speech are never used.  Words without a row keep their spelling.
    """
    tags = resolved_pos.select("word", "tag")
    cand = resolved_lemma.where(F.col("pos").isin("n", "v")).join(tags, "word", "left")
    wanted = F.when(F.lower(F.coalesce("tag", F.lit(DEFAULT_TAG))).contains("v"), "v").otherwise("n")
    return cand.where(F.col("pos") == wanted).select("word", "lemma")
