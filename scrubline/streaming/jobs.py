"""The live cleaning job and its streaming variants.

Every job takes a streaming DataFrame of topic records (Kafka, or a folder
of files with the same columns), the paths of its sink and of its
checkpoint, and the stop-word list; it returns the ``StreamingQuery``
handle, through which the caller waits for or stops the query.  A restart
with the same checkpoint path resumes exactly where the last committed
micro-batch ended.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scrubline.functions.messages import encode_message, record_id
from scrubline.operators import cleaning, counting, lexical, records
from scrubline.sources.topic import POSITION, parse_messages, topic_messages
from scrubline.streaming import sinks, windows


def cleaned_values(raw: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Records -> published JSON values of the kept, cleaned messages."""
    kept = cleaning.clean_messages(parse_messages(raw), stop_words)
    return kept.select(encode_message("author_id", "text").alias("value"))


def cleaned_records(raw: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Records -> id, author_id, cleaned text of the kept messages."""
    kept = cleaning.clean_messages(topic_messages(raw), stop_words)
    return kept.select(record_id().alias("id"), "author_id", "text")


def start_clean_message_stream(raw: DataFrame, sink_path: str | None, checkpoint: str,
                               stop_words: Iterable[str], trigger: dict | None = None,
                               kafka: dict | None = None) -> StreamingQuery:
    """The live job: parse, clean, drop empty results, publish JSON values
    to an output topic (``kafka`` options) or a folder of JSON lines."""
    return sinks.start_json_lines(cleaned_values(raw, stop_words), sink_path, checkpoint, trigger, kafka)


def start_clean_json_lines(spark, source_folder: str, sink_path: str, checkpoint: str,
                           stop_words: Iterable[str], trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The live job fed by a folder of JSON-lines files: each line is one
    payload.  Files are read once each; the checkpoint records which."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(source_folder)
    payloads = lines.select(F.col("value").cast("binary").alias("value"))
    return sinks.start_json_lines(cleaned_values(payloads, stop_words), sink_path, checkpoint, trigger)


def start_keyed_table(raw: DataFrame, path: str, checkpoint: str, stop_words: Iterable[str],
                      trigger: dict | None = None) -> StreamingQuery:
    """Cleaned rows keyed by record id; rewriting an id replaces it."""
    return sinks.start_keyed_sink(cleaned_records(raw, stop_words), path, checkpoint, trigger=trigger)


def start_key_value_store(raw: DataFrame, path: str, checkpoint: str, stop_words: Iterable[str],
                          trigger: dict | None = None) -> StreamingQuery:
    """Cleaned rows as key-value entries (JSON, key = record id)."""
    return sinks.start_keyed_sink(cleaned_records(raw, stop_words), path, checkpoint,
                                  trigger=trigger, fmt="json")


def start_sinks(raw: DataFrame, targets: Sequence[sinks.Sink], checkpoint: str, stop_words: Iterable[str],
                trigger: dict | None = None) -> StreamingQuery:
    """One cleaning pass feeding any number of sinks; stopping the returned
    query stops them all."""
    w = cleaned_records(raw, stop_words).writeStream.option("checkpointLocation", checkpoint)
    run = sinks.checkpoint_run(raw.sparkSession, checkpoint)
    return sinks.with_trigger(w, trigger).foreachBatch(sinks.write_to_sinks(targets, run)).start()


def start_fan_out(raw: DataFrame, topic_path: str | None, table_path: str, kv_path: str, checkpoint: str,
                  stop_words: Iterable[str], trigger: dict | None = None,
                  kafka: dict | None = None) -> StreamingQuery:
    """Feed an output topic, a keyed table and a key-value store.  With ``kafka``
    options the output topic is a Kafka topic, else a folder, as the others are."""
    topic = ("kafka", kafka) if kafka else ("text", {"path": topic_path})
    targets = [sinks.Sink("topic", "topic", *topic), sinks.Sink("table", "table", "parquet", {"path": table_path}),
               sinks.Sink("kv", "key_value", "json", {"path": kv_path})]
    return start_sinks(raw, targets, checkpoint, stop_words, trigger)


def start_drop_replayed(raw: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Drop records delivered again at a seen position (state keeps every
    seen position, across micro-batches and restarts)."""
    deduped = raw.dropDuplicates(list(POSITION))
    w = deduped.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return sinks.with_trigger(w, trigger).format("parquet").start(path)


def start_word_count(raw: DataFrame, path: str, checkpoint: str, stop_words: Iterable[str],
                     trigger: dict | None = None) -> StreamingQuery:
    """Running count per cleaned word in checkpointed state; each
    micro-batch emits the changed counts into a keyed store (key word)."""
    words = counting.space_words(cleaning.clean_messages(parse_messages(raw), stop_words))
    counts = counting.count_words(words)
    return sinks.start_keyed_sink(counts, path, checkpoint, output_mode="update", trigger=trigger)


def start_lemma_word_count(raw: DataFrame, lookup: DataFrame, path: str, checkpoint: str,
                           stop_words: Iterable[str], trigger: dict | None = None) -> StreamingQuery:
    """Running count per lemmatized cleaned word.  ``lookup`` (word ->
    lemma) is a static table read when each micro-batch is planned."""
    words = counting.space_words(cleaning.clean_messages(parse_messages(raw), stop_words))
    counts = counting.count_words(lexical.lemma_words(words, lookup))
    return sinks.start_keyed_sink(counts, path, checkpoint, output_mode="update", trigger=trigger)


def start_author_counts(raw: DataFrame, path: str, checkpoint: str, stop_words: Iterable[str],
                        trigger: dict | None = None) -> StreamingQuery:
    """Running count of published messages per author (NULL is a group)."""
    kept = cleaning.clean_messages(parse_messages(raw), stop_words)
    counts = kept.groupBy("author_id").agg(F.count(F.lit(1)).alias("kept"))
    return sinks.start_keyed_sink(counts, path, checkpoint, output_mode="update", trigger=trigger)


def start_windowed_word_count(raw: DataFrame, path: str, checkpoint: str, stop_words: Iterable[str],
                              window: int = 3600, delay: str = "6 hours", trigger: dict | None = None) -> StreamingQuery:
    """Cleaned words per window of ``window`` seconds of record time.

    A window's counts are state until the watermark, ``delay`` behind the latest
    record, passes its end; then they go.  Later words of a closed window are not
    lost: they are written as late corrections.  Read the result with
    ``read_windowed_word_count``."""
    words = counting.space_words(cleaning.clean_messages(topic_messages(raw), stop_words), keep=("ts",))
    return sinks.start_keyed_sink(windows.count_in_windows(words, window, delay), path, checkpoint, output_mode="update", trigger=trigger)


def read_windowed_word_count(spark: SparkSession, path: str) -> DataFrame:
    """Window, word, count over all records so far, and how many of these came
    after their window had closed (``late``)."""
    window = ["window_start", "window_end", "word"]
    # Within a run, the count of an open window only grows: its largest is its last.
    runs = spark.read.parquet(path).groupBy("run", *window).agg(
        F.coalesce(F.max(F.when(~F.col("late"), F.col("count"))), F.lit(0)).alias("on_time"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("count"))), F.lit(0)).alias("late"))
    return runs.groupBy(*window).agg(F.sum(F.col("on_time") + F.col("late")).alias("count"), F.sum("late").alias("late"))


def resume_writer(out_path: str, commit_path: str):
    """``foreachBatch`` function that writes a batch's cleaned rows under its
    batch id, then appends one commit per topic partition it read (the next
    offset to read), so the commit log advances as batches finish."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            kept = batch.where(F.col("text") != "").select(*POSITION, "author_id", "text")
            sinks.write_batch(kept, out_path, batch_id)
            commits = (batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset"))
                       .withColumn("committed_at", F.current_timestamp()))
            sinks.write_batch(commits, commit_path, batch_id)
        finally:
            batch.unpersist()
    return write


def start_resume_from_commits(raw: DataFrame, effective_commits: DataFrame, out_path: str, commit_path: str,
                              checkpoint: str, stop_words: Iterable[str],
                              trigger: dict | None = None) -> StreamingQuery:
    """Clean only the records at or above their partition's effective
    commit (all records of partitions without one), writing the kept rows
    and new commits batch by batch.  A job on a new checkpoint writes a new run
    beside the earlier ones.

    With Kafka, pass ``sources.kafka_starting_offsets(effective_commits)``
    as the source's starting offsets as well; the filter then only guards
    against records the source delivers from before a rewind point.
    """
    run = sinks.checkpoint_run(raw.sparkSession, checkpoint)
    todo = records.unprocessed_records(raw, effective_commits)
    cleaned = cleaning.with_cleaned_text(topic_messages(todo), stop_words)
    w = cleaned.writeStream.option("checkpointLocation", checkpoint)
    return sinks.with_trigger(w, trigger).foreachBatch(
        resume_writer(f"{out_path}/run={run}", f"{commit_path}/run={run}")).start()
