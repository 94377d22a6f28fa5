"""Readers for the inbound message topic.

A topic arrives either from Kafka or, for backfills and tests, from a table
with the Kafka source's columns (``key, value, topic, partition, offset,
timestamp, timestampType``).  Both give the same schema, as a batch or as a
stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.messages import MESSAGE_FIELDS, decode_payload, message_documents, only_document

RAW_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
              "timestamp TIMESTAMP, timestamptype INT")

# Columns that identify one record of the topic.
POSITION = ("topic", "partition", "offset")


def read_topic_table(spark: SparkSession, path: str, stream: bool = False,
                     fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read topic records stored as files (one table or a folder of parts).

    As a stream the fixed schema is given up front; ``options`` pass through
    (e.g. ``maxFilesPerTrigger``).
    """
    opts = dict(options or {})
    if stream:
        reader = spark.readStream.schema(RAW_SCHEMA).format(fmt).options(**opts)
        return reader.load(path)
    return spark.read.format(fmt).options(**opts).load(path)


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     stream: bool = True, starting_offsets: str = "earliest",
                     options: dict | None = None) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the cluster).

    ``starting_offsets`` takes Kafka's JSON form, e.g. the output of
    ``scrubline.sources.commits.kafka_starting_offsets``.
    """
    reader = spark.readStream if stream else spark.read
    opts = kafka_source_options(bootstrap_servers, topic, starting_offsets, options)
    return reader.format("kafka").options(**opts).load()


def kafka_source_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                         options: dict | None = None) -> dict[str, str]:
    """Options of the Kafka source: subscribe to ``topic``; a missing offset
    (retention) is skipped rather than failing the query; ``options`` (e.g.
    ``maxOffsetsPerTrigger``) override."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets, "failOnDataLoss": "false"}
    opts.update(options or {})
    return opts


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer splits than the session's parallelism over
    that many tasks (a small table in one row group would otherwise be
    cleaned by one task).  Inputs with enough splits are left as they are."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def _parsed(raw: DataFrame, keep: list[str]) -> DataFrame:
    # The one-element explode evaluates the JSON reader once per record and
    # keeps later filters on the parsed fields from being rewritten into a
    # second copy of the parse below it.
    docs = raw.select(*keep, F.explode(F.array(message_documents(decode_payload("value")))).alias("_d"))
    one = only_document(F.col("_d"))
    return docs.select(*keep, *[one[f].alias(f) for f in MESSAGE_FIELDS])


def parse_messages(raw: DataFrame) -> DataFrame:
    """One row per record: author_id, text parsed leniently from the payload."""
    return _parsed(raw, [])


def topic_messages(raw: DataFrame) -> DataFrame:
    """One row per record: its position and time beside the parsed message."""
    return _parsed(raw.withColumnRenamed("timestamp", "ts"), [*POSITION, "ts"])
