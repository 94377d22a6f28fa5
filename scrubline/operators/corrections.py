"""Suggest the known word that an unknown word was probably meant to be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _at_each(word: Column, change, least: int = 1) -> Column:
    """``change(head, i)`` for each place i of a word, from 1, where ``head`` is
    what stands before it; words of fewer than ``least`` characters have none."""
    places = F.when(F.length(word) >= least, F.sequence(F.lit(1), F.length(word) - (least - 1))).otherwise(
        F.array().cast("array<int>"))
    return F.transform(places, lambda i: change(F.substring(word, F.lit(1), i - 1), i))


def _rest(word: Column, start: Column) -> Column:
    return F.substring(word, start, F.length(word))


def _without_one(word: Column) -> Column:
    return _at_each(word, lambda head, i: F.concat(head, _rest(word, i + 1)))


def _masked(word: Column) -> Column:
    return _at_each(word, lambda head, i: F.concat(F.lit("*"), head, F.lit("\0"), _rest(word, i + 1)))


def _swapped(word: Column) -> Column:
    return _at_each(word, lambda head, i: F.concat(head, F.substring(word, i + 1, F.lit(1)), F.substring(word, i, F.lit(1)),
                                                   _rest(word, i + 2)), least=2)


def _marked(mark: str, words: Column) -> Column:
    return F.transform(words, lambda w: F.concat(F.lit(mark), w))


def suggest_corrections(words: DataFrame, known: DataFrame) -> DataFrame:
    """``words`` that are not in ``known`` (word, weight), each with a suggestion:
    the known word one slip away (a character too many, missing or replaced, or
    two neighbours swapped) of the largest weight, ties going to the first in
    code-point order; NULL if there is none.

    Both sides write keys that meet exactly when one slip lies between two words.
    Of the known words that share a key only the best is kept before the join, so
    a key gives an unknown word one row, however many known words it fits."""
    word = F.col("word")
    keys = F.concat(F.array(F.concat(F.lit("="), word)), _marked("-", _without_one(word)), _masked(word))
    best = F.min(F.struct((-F.col("weight")).alias("weight"), word.alias("suggestion"))).alias("best")
    index = known.select("word", "weight", F.explode(keys).alias("key")).groupBy("key").agg(best)
    unknown = words.join(known.select("word"), "word", "left_anti")
    slips = F.concat(_marked("=", _without_one(word)), _marked("=", _swapped(word)),
                     F.array(F.concat(F.lit("-"), word)), _masked(word))
    found = (unknown.select("word", F.explode(F.array_distinct(slips)).alias("key")).join(index, "key")
             .groupBy("word").agg(F.min("best")["suggestion"].alias("suggestion")))
    return unknown.join(found, "word", "left")
