"""Word search over cleaned messages, and phrases of two words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.joins import broadcast_if_small
from scrubline.operators.lookup import read_shelved
from scrubline.runtime import materialize


def word_index(messages: DataFrame) -> DataFrame:
    """One row per word and message of ``messages`` (id, text; ids distinct,
    words separated by blanks): word, id, occurrences, messages (how many hold
    the word) and weight, which grows with the occurrences and with the rarity
    of the word: occurrences * ln(all messages / messages)."""
    words = messages.select("id", F.posexplode(F.split("text", " ")).alias("position", "word"))
    found = materialize(words.groupBy("word", "id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if(F.col("position") == 0).alias("first")), "word-index")
    # Each message has one first word.
    total = found.agg(F.sum("first")).first()[0] or 0
    holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("messages"))
    return found.join(broadcast_if_small(materialize(holding, "word-messages")), "word").select(
        "word", "id", "occurrences", "messages", (F.col("occurrences") * F.log(F.lit(float(total)) / F.col("messages"))).alias("weight"))


def search(spark: SparkSession, index: str, word: str, most: int = 100) -> DataFrame:
    """The messages that hold ``word``, best match first, from an index written
    with ``lookup.write_shelved(word_index(...), index, "word", "id")``."""
    return read_shelved(spark, index, "word", word).orderBy(F.desc("weight"), "id").limit(most)


def phrase_scores(messages: DataFrame) -> DataFrame:
    """All pairs of neighbouring words of the texts (separated by blanks), in
    their order: first_word, second_word, count, and score, by how much the pair
    is more frequent than its words' places in pairs would make it by chance."""
    words = messages.select(F.split("text", " ").alias("w")).where("size(w) > 1")
    pairs = words.select(F.explode(F.expr("arrays_zip(slice(w, 1, size(w) - 1), slice(w, 2, size(w) - 1))")).alias("p"))
    counts = materialize(pairs.groupBy(F.col("p.0").alias("first_word"), F.col("p.1").alias("second_word"))
                         .agg(F.count(F.lit(1)).alias("count")), "word-pairs")
    total = counts.agg(F.sum("count")).first()[0] or 0
    first = counts.groupBy("first_word").agg(F.sum("count").alias("f"))
    second = counts.groupBy("second_word").agg(F.sum("count").alias("s"))
    joined = counts.join(broadcast_if_small(first), "first_word").join(broadcast_if_small(second), "second_word")
    score = F.col("count") * F.lit(float(total)) / (F.col("f").cast("double") * F.col("s"))
    return joined.select("first_word", "second_word", "count", score.alias("score"))
