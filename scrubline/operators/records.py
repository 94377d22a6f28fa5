"""Operators over topic records: dedupe by position, validation, offsets,
lateness and per-author / per-hour reports.

Topic partitions are skewed (one author's records all land in one
partition), so nothing here sorts or gathers a whole topic partition in one
task: work is keyed by record position, by offset block, or aggregated
partially before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.functions.messages import decode_payload, parse_payload, record_id, typed_documents, validation_reason
from scrubline.operators.joins import broadcast_if_small
from scrubline.runtime import materialize, new_run
from scrubline.sources.topic import POSITION

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Offsets per block when a running value is computed along a partition.
OFFSET_BLOCK = 1 << 20


def _floor_micros(ts: Column, unit: int) -> Column:
    m = F.unix_micros(ts)
    return m - F.pmod(m, F.lit(unit))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts`` (independent of the session time
    zone; 1969-12-31 23:59:59.999 falls in 1969-12-31 23:00)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date((_floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record position (rows at one position are copies)."""
    return df.dropDuplicates(list(POSITION))


def collapse_copies(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """One row per position with the number of delivered copies.  The result
    is hash-partitioned by position, which later per-position regroups reuse."""
    others = [c for c in df.columns if c not in POSITION]
    return df.groupBy(*POSITION).agg(*[F.any_value(c).alias(c) for c in others],
                                      F.count(F.lit(1)).alias(copies_col))


def expand_copies(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Inverse of ``collapse_copies``: repeat each row ``copies`` times."""
    cols = [c for c in df.columns if c != copies_col]
    return df.select(*cols, F.explode(F.sequence(F.lit(1), F.col(copies_col))).alias("_copy")).drop("_copy")


def with_record_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    return df.withColumn(id_col, record_id())


def with_validation_reason(raw: DataFrame, reason_col: str = "reason") -> DataFrame:
    """Add the validation reason (NULL for valid records).  The VARIANT read
    of the payload is evaluated once, behind a one-element explode, and the
    reason is a second projection over it."""
    typed = raw.select("*", F.explode(F.array(typed_documents("value"))).alias("_typed"))
    out = typed.withColumn(reason_col, validation_reason("value", F.col("_typed")))
    return out.drop("_typed")


def quarantine(raw: DataFrame) -> DataFrame:
    """Failing records with their reason: topic, partition, offset, decoded
    value, reason.  Valid records are not returned."""
    checked = with_validation_reason(raw.select(*POSITION, "value"))
    return (checked.where(F.col("reason").isNotNull())
            .select(*POSITION, decode_payload("value").alias("value"), "reason"))


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records unchanged, quarantined records with reason)."""
    valid = with_validation_reason(raw, "_reason").where(F.col("_reason").isNull()).drop("_reason")
    return valid, quarantine(raw)


def route_by_validation(raw: DataFrame, path: str) -> None:
    """Write every record, unchanged, under ``path/outcome=<reason>``, with
    outcome 'ok' for valid records: one pass passes valid records on and
    sets the failing ones aside with their reason."""
    checked = with_validation_reason(raw)
    out = checked.withColumn("outcome", F.coalesce("reason", F.lit("ok"))).drop("reason")
    out.write.mode("overwrite").partitionBy("outcome").parquet(path)


def validation_report(raw: DataFrame) -> DataFrame:
    """Records per validation outcome ('ok' for valid ones)."""
    checked = with_validation_reason(raw.select("value"))
    return (checked.select(F.coalesce("reason", F.lit("ok")).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("records")))


def consumer_lag(raw: DataFrame, effective_commits: DataFrame) -> DataFrame:
    """Per topic partition: offset range, effective commit, lag and the
    distinct offsets at or above the commit."""
    positions = raw.select(*POSITION).distinct()
    commits = broadcast_if_small(effective_commits.select(
        "topic", "partition", F.col("offset").alias("committed_offset")))
    joined = positions.join(commits, ["topic", "partition"], "left")
    pending = F.when(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")), 1)
    agg = joined.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.any_value("committed_offset").alias("committed_offset"),
        F.count(pending).alias("pending_records"))
    lag = F.col("end_offset") - F.coalesce("committed_offset", "first_offset")
    return agg.select("topic", "partition", "first_offset", "end_offset", "committed_offset",
                      lag.alias("lag"), "pending_records")


def unprocessed_records(raw: DataFrame, effective_commits: DataFrame) -> DataFrame:
    """Records at or above their partition's effective commit; partitions
    without a commit from their first record."""
    commits = broadcast_if_small(effective_commits.select(
        "topic", "partition", F.col("offset").alias("_start")))
    joined = raw.join(commits, ["topic", "partition"], "left")
    return joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).drop("_start")


def processed_records(raw: DataFrame, effective_commits: DataFrame) -> DataFrame:
    """Records below their partition's effective commit."""
    commits = broadcast_if_small(effective_commits.select("topic", "partition", F.col("offset").alias("_start")))
    return raw.join(commits, ["topic", "partition"]).where(F.col("offset") < F.col("_start")).drop("_start")


def unparsed_records(raw: DataFrame) -> DataFrame:
    """Records, unchanged, whose payload gives no text."""
    return raw.withColumn("_text", F.explode(F.array(parse_payload("value")["text"]))).where("_text is null").drop("_text")


def retried_payloads(raw: DataFrame) -> DataFrame:
    """Groups of equal (partition, key, value) bytes at two or more distinct
    offsets.

    Payloads can be large, so groups are found by digest, and the bytes are
    then read at the first offset of each group only.
    """
    sizes = [F.coalesce(F.length(c).cast("string"), F.lit("null")) for c in ("key", "value")]
    content = F.concat(F.concat_ws(":", *sizes, F.lit("")).cast("binary"),
                       *[F.coalesce(c, F.lit(b"")) for c in ("key", "value")])
    digest = F.sha2(content, 256)
    groups = (raw.select("partition", "offset", digest.alias("_h")).groupBy("partition", "_h")
              .agg(F.count_distinct("offset").alias("copies"), F.min("offset").alias("first_offset"),
                   F.max("offset").alias("last_offset"))
              .where(F.col("copies") >= 2))
    groups = broadcast_if_small(materialize(groups, "retries"))
    payloads = raw.select("partition", F.col("offset").alias("first_offset"), digest.alias("_h"), "key", "value")
    return payloads.join(groups, ["partition", "first_offset", "_h"]).dropDuplicates(["partition", "_h"]).drop("_h")


def late_records(raw: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per topic partition, in offset order over distinct positions: records
    whose timestamp is below the largest timestamp of earlier offsets, and
    the largest such gap in seconds.

    The running maximum is a two-level prefix scan: the maximum of each
    block of ``block`` offsets, a running maximum over blocks, then a running
    maximum inside each block seeded with the blocks before it.  A hot
    partition is thus spread over many tasks.
    """
    rec = raw.select(*POSITION, "timestamp").dropDuplicates(list(POSITION))
    rec = rec.withColumn("_b", F.floor(F.col("offset") / F.lit(block)))
    blocks = rec.groupBy("topic", "partition", "_b").agg(F.max("timestamp").alias("_bmax"))
    wb = Window.partitionBy("topic", "partition").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("topic", "partition", "_b", F.max("_bmax").over(wb).alias("_before"))
    wi = Window.partitionBy("topic", "partition", "_b").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    rec = rec.withColumn("_local", F.max("timestamp").over(wi))
    rec = rec.join(blocks, ["topic", "partition", "_b"], "left")
    prev = F.greatest("_local", "_before")
    gap = (F.unix_micros(prev) - F.unix_micros("timestamp")) / F.lit(1e6)
    rec = rec.withColumn("_gap", F.when(F.col("timestamp") < prev, gap))
    return rec.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("_gap").alias("late_records"),
        F.coalesce(F.max("_gap"), F.lit(0.0)).cast("double").alias("max_lateness_seconds"))


def author_activity(messages: DataFrame) -> DataFrame:
    """Per author (NULL as one group): distinct record positions and the
    smallest and largest record timestamps."""
    per_pos = messages.groupBy("author_id", *POSITION).agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    return per_pos.groupBy("author_id").agg(F.count(F.lit(1)).alias("records"),
                                            F.min("_lo").alias("first_ts"), F.max("_hi").alias("last_ts"))


def drop_report(flagged: DataFrame) -> DataFrame:
    """Per author: records, records with text, kept, dropped (needs a
    Boolean ``kept`` column, see operators.cleaning.kept_flag)."""
    agg = flagged.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("records"), F.count("text").alias("with_text"),
        F.count(F.when(F.col("kept"), 1)).alias("kept"))
    return agg.withColumn("dropped", F.col("with_text") - F.col("kept"))


def hourly_counts(flagged: DataFrame) -> DataFrame:
    """Per UTC hour of record time: records, kept records and exact distinct
    authors.  Distinct authors are counted by a (hour, author) aggregation
    first, so a busy hour is combined partially."""
    hourly = flagged.select(hour_start("ts").alias("window_start"), "author_id", "kept")
    per_author = hourly.groupBy("window_start", "author_id").agg(
        F.count(F.lit(1)).alias("_r"), F.count(F.when(F.col("kept"), 1)).alias("_k"))
    return per_author.groupBy("window_start").agg(
        F.sum("_r").alias("records"), F.sum("_k").alias("kept"), F.count("author_id").alias("authors"))


def export_by_day(rows: DataFrame, path: str, ts_col: str = "ts") -> str:
    """Write rows partitioned by the UTC day of ``ts_col`` and return the folder.

    Every run writes its own folder under ``path``, and readers take the one
    that ``runtime.latest_run`` names.  So a rerun replaces the export instead
    of adding to it, and readers of the older one are not disturbed."""
    out = new_run(path)
    rows.withColumn("day", utc_day(ts_col)).drop(ts_col).write.partitionBy("day").parquet(out)
    return out


def newest_per_author(messages: DataFrame, most: int = 10) -> DataFrame:
    """Each author's ``most`` newest messages, ranked from 1: by ts, then offset,
    partition and topic, each the largest first.  Rows without an author are left
    out.  Every task first drops what its own rows rule out, so an author with
    very many messages sends few of them on."""
    newest = Window.partitionBy("author_id").orderBy(*(F.desc(c) for c in ("ts", "offset", "partition", "topic")))
    ranked = messages.where("author_id is not null").withColumn("rank", F.row_number().over(newest))
    return ranked.where(F.col("rank") <= most)


def copied_texts(messages: DataFrame) -> DataFrame:
    """Texts that at least two authors posted: text, authors, messages (those
    without an author too), first_seen and last_seen."""
    per_author = messages.groupBy("text", "author_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    return per_author.groupBy("text").agg(
        F.count("author_id").alias("authors"), F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).where("authors > 1")


def offset_runs(positions: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Longest runs of neighbouring records that are all done or all not done.

    ``positions`` has one row per record: topic, partition, offset and done.
    Offsets that no record has do not end a run.  Gives start_offset, end_offset
    (the last record's offset plus one), done and records.

    Runs are numbered inside each block of ``block`` offsets first; one row per
    block then tells how many runs lie before it, so no task sorts a whole
    partition."""
    rows = positions.withColumn("_b", F.floor(F.col("offset") / F.lit(block)))
    inside = Window.partitionBy("topic", "partition", "_b").orderBy("offset")
    turns = F.coalesce((F.lag("done").over(inside) != F.col("done")).cast("long"), F.lit(0))
    parts = rows.withColumn("_turn", turns).withColumn("_run", F.sum("_turn").over(inside)).groupBy(
        "topic", "partition", "_b", "_run").agg(
        F.min("offset").alias("start_offset"), F.max("offset").alias("_last"), F.any_value("done").alias("done"),
        F.count(F.lit(1)).alias("records"))
    parts = materialize(parts, "offset-runs")
    along = Window.partitionBy("topic", "partition").orderBy("_b")
    blocks = parts.groupBy("topic", "partition", "_b").agg(
        F.min_by("done", "_run").alias("_first"), F.max_by("done", "_run").alias("_end"), F.max("_run").alias("_turns"))
    # A block's first run is a new one only if it differs from the run before it.
    blocks = blocks.withColumn("_new", F.coalesce((F.lag("_end").over(along) != F.col("_first")).cast("long"), F.lit(0)))
    before = blocks.select("topic", "partition", "_b", (
        F.sum(F.col("_new") + F.col("_turns")).over(along) - F.col("_turns")).alias("_before"))
    return (parts.join(before, ["topic", "partition", "_b"])
            .groupBy("topic", "partition", (F.col("_before") + F.col("_run")).alias("_run"))
            .agg(F.min("start_offset").alias("start_offset"), (F.max("_last") + 1).alias("end_offset"),
                 F.any_value("done").alias("done"), F.sum("records").alias("records")).drop("_run"))
