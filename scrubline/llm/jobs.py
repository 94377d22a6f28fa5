"""Corpus jobs over a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import (chat, language, line_dedup, near_dedup, packing, phrases, pieces, quality, token_files, toxicity,
                           warc)
from scrubline.llm.splits import held_out
from scrubline.plans.tables import read_table
from scrubline.runtime import new_work_dir


def rank_file() -> str:
    """The byte-pair rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def added_tokens() -> dict[str, int]:
    """Tokens outside the rank file, from the tokenizer in the same folder."""
    return packing.added_tokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    pieces = packing.token_pieces(read_table(spark, tables, "documents"), rank_file(), added_tokens())
    pieces = packing.materialize(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                                 "token-pieces")
    return packing.pack(pieces)


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    return line_dedup.dedup_lines(read_table(spark, tables, "documents").select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"))


def toxicity_model(spark: SparkSession, tables: str) -> toxicity.ToxicityModel:
    """A classifier trained on the labelled documents that are not held out."""
    docs, labels = (read_table(spark, tables, name).where(~held_out()) for name in ("documents", "labels"))
    return toxicity.train(docs, labels)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score and verdict for each document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, tables))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def language_trees(spark: SparkSession, tables: str) -> language.ContextTrees:
    """Context trees of all languages in the documents that are not held out."""
    return language.train(read_table(spark, tables, "documents").where(~held_out()))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = language.identify(docs, language_trees(spark, tables))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def rule_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics and the quality verdict for each document."""
    return quality.assess(read_table(spark, tables, "documents"))


def chat_records(rows: DataFrame) -> DataFrame:
    """One JSON record per conversation from rows of conv_id, turn, role and text."""
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    return grouped.select("conv_id", F.to_json(F.struct(F.transform("messages", lambda m: F.struct(
        m["role"].alias("role"), m["content"].alias("content"))).alias("messages"))).alias("record"))


def formatted_chats(rows: DataFrame) -> DataFrame:
    """Formatted conversations, with digests of what a reader gets back from the format.

    Rows with equal turns are ordered by role, then text; a null turn comes first;
    null texts are empty.  A conversation beyond the size limit of the JSON reader
    (about 20 million characters in one text) raises an error."""
    chats = chat.format_chats(chat_records(rows))
    lost = F.raise_error(F.concat(F.lit("conversation too large to format: "), F.col("conv_id").cast("string")))
    chats = chats.withColumn("formatted", F.coalesce("formatted", lost.cast("string")))
    said = F.array_join(F.transform(chat.read_turns(F.col("formatted")),
                                    lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = chat.learned_text(F.col("formatted"), F.col("loss_spans"))
    return chats.select(
        "conv_id", F.size(chat.read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"), "formatted")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to web archives and index what these hold."""
    files = warc.write_archives(read_table(spark, tables, "pages"), warc.new_archive_folder(spark))
    return warc.archive_index(warc.read_archives(files)).drop("url")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of each document, and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.decode_texts(pieces.encode_texts(read_table(spark, tables, "documents"), model), model)


def token_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents to compressed files, and index what these hold."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_tokens(read_table(spark, tables, "documents"), folder,
                             packing.piece_encoder(rank_file(), added_tokens(), capacity=1 << 40))
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The best-scored phrases of each language."""
    return phrases.collocations(read_table(spark, tables, "documents"))
