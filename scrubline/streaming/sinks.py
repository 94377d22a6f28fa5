"""Streaming sinks with replay-safe writes.

* ``start_json_lines``: append JSON lines to a folder (exactly once through
  the file sink's own commit log) or to a Kafka topic.
* Keyed sinks write each micro-batch into its own ``run=<n>/batch=<id>``
  folder with overwrite, inside ``foreachBatch``.  The run belongs to the
  checkpoint: a batch replayed after a failure or a restart rewrites the same
  folder, while a job on a new checkpoint writes a new run beside the old ones.
  Reading resolves each key to its row from the latest batch of the latest run.
* External stores are written through their connector, which replaces rows by
  key itself.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scrubline.functions.messages import encode_message


def with_trigger(writer, trigger: dict | None):
    """Apply a trigger (keyword arguments of DataStreamWriter.trigger);
    by default process what is available now, then stop."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_json_lines(values: DataFrame, path: str | None, checkpoint: str, trigger: dict | None = None,
                     kafka: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Publish a ``value`` column: to Kafka when ``kafka`` options are given
    (``kafka.bootstrap.servers``, ``topic``), else as text lines to ``path``."""
    w = values.select("value").writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    w = with_trigger(w, trigger)
    if kafka:
        return w.format("kafka").options(**kafka).start()
    return w.format("text").start(path)


def checkpoint_run(spark: SparkSession, checkpoint: str) -> int:
    """The run number of a checkpoint: the time in milliseconds at which a
    keyed sink first used it, noted as a folder name inside the checkpoint."""
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/sink-run")
    files = folder.getFileSystem(conf)
    if not files.exists(folder):
        files.mkdirs(jvm.org.apache.hadoop.fs.Path(folder, str(time.time_ns() // 1_000_000)))
    return min(int(f.getPath().getName()) for f in files.listStatus(folder))


def connector_writer(fmt: str, options: dict[str, str], mode: str = "append"):
    """``foreachBatch`` function for an external store (for example format
    ``org.apache.spark.sql.cassandra`` with keyspace and table, or a key-value
    store with its key column).  The store must replace rows by key."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(fmt).options(**options).mode(mode).save()
    return write


def write_batch(batch: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    batch.write.mode("overwrite").format(fmt).options(**(options or {})).save(f"{path}/batch={batch_id}")


#: What a sink holds: JSON messages, or rows with an id as key.
KINDS = ("topic", "table", "key_value")
#: Formats that write to a folder, the option ``path``; others are connectors.
FOLDER_FORMATS = ("parquet", "orc", "json", "csv", "text")


@dataclass(frozen=True)
class Sink:
    """Where cleaned messages go: a topic of JSON messages, or a keyed table or
    key-value store of id, author_id and text."""

    name: str
    kind: str
    format: str
    options: dict[str, str]


def write_to_sinks(targets: Sequence[Sink], run: int):
    """``foreachBatch`` function that gives each batch of id, author_id and text
    to all sinks; the batch is computed once.

    Folders get one folder per batch, which a replayed batch rewrites.  A keyed
    store replaces rows by key itself.  A topic may get a replayed batch again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for sink in targets:
                rows = batch.select(encode_message("author_id", "text").alias("value")) if sink.kind == "topic" else batch
                if sink.format in FOLDER_FORMATS:
                    options = {k: v for k, v in sink.options.items() if k != "path"}
                    write_batch(rows, f"{sink.options['path']}/run={run}", batch_id, sink.format, options)
                else:
                    connector_writer(sink.format, sink.options)(rows, batch_id)
        finally:
            batch.unpersist()
    return write


def keyed_batch_writer(path: str, fmt: str = "parquet"):
    """``foreachBatch`` function for a keyed store at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id, fmt)
    return write


def start_keyed_sink(rows: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                     trigger: dict | None = None, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> StreamingQuery:
    """Stream rows into a keyed store: a folder at ``path`` (see
    ``read_keyed``), or with ``options`` an external store of format ``fmt``."""
    if options is not None:
        write = connector_writer(fmt, options)
    else:
        write = keyed_batch_writer(f"{path}/run={checkpoint_run(rows.sparkSession, checkpoint)}", fmt)
    w = rows.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).foreachBatch(write).start()


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str], fmt: str = "parquet",
               schema: str | None = None) -> DataFrame:
    """Current content of a keyed store: per key, its row of the latest batch
    of the latest run.
    NULL is a key value like any other."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema + ", run BIGINT, batch BIGINT")
    df = reader.load(path)
    cols = [c for c in df.columns if c not in keys and c not in ("run", "batch")]
    latest = F.max_by(F.struct(*cols), F.struct("run", "batch")).alias("_r")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def compact_keyed(spark: SparkSession, path: str, new_path: str, keys: Sequence[str], fmt: str = "parquet",
                  schema: str | None = None) -> None:
    """Copy a keyed store to ``new_path`` with one row per key, so that reads no
    longer scan every past batch.  Stop the job first, then start it again on
    the same checkpoint with the new path: its next batches count as newer."""
    last = (spark.read.format(fmt).schema("run BIGINT, batch BIGINT").load(path)
            .agg(F.max(F.struct("run", "batch")).alias("l")).first()["l"])
    rows = read_keyed(spark, path, keys, fmt, schema)
    rows.write.format(fmt).save(f"{new_path}/run={last['run']}/batch={last['batch']}")
