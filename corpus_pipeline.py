"""From raw documents to packed training sequences.

Each stage takes what the stage before it kept, filters or edits it, and hands
on a table with the same columns; the last one gives the token sequences.
Every stage's result is written as Parquet and read again, so a lost executor
or a restart never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import jobs, language, line_dedup, near_dedup, packing, toxicity
from scrubline.plans.tables import read_table
from scrubline.runtime import materialize

#: A language verdict needs at least this share of probability.
LEAST_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the toxicity model marks."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(spark, tables))
    return scored.where("predicted = 0").select(*docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters or without a clear language."""
    found = language.identify(docs, jobs.language_trees(spark, tables))
    clear = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(clear).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Delete passages that earlier documents hold, and documents that consist of such passages."""
    cleaned = line_dedup.dedup_lines(docs).where("lines_removed = 0 or trim(' \t\r\n', text) != ''")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, once."""
    kept = near_dedup.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids in sequences of 1024, one row per piece of a document."""
    return packing.pack(materialize(packing.token_pieces(docs, jobs.rank_file(), jobs.added_tokens()), "token-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table of ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), f"corpus-{name}")
    return docs
