"""The consumer commit log: one row per offset commit of the job."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Per (topic, partition): the commit with the latest committed_at, ties
    to the larger offset.  A later, lower commit (a rewind) wins."""
    best = F.max(F.struct("committed_at", "offset"))
    return (commits.groupBy("topic", "partition").agg(best.alias("c"))
            .select("topic", "partition", F.col("c.offset").alias("offset"),
                    F.col("c.committed_at").alias("committed_at")))


def kafka_starting_offsets(effective: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON for the effective commits.

    Partitions missing from the log are left out, so Kafka starts them at
    the ``earliest`` default the caller passes for them.  The driver holds
    one row per partition, as Kafka's own client does.
    """
    rows = effective.select("topic", "partition", "offset").collect()
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r["offset"])
    return json.dumps(out, sort_keys=True)


def commits_from_runs(runs: DataFrame) -> DataFrame:
    """One commit per partition from its runs of done and open records (see
    ``records.offset_runs``): the first offset that is not known to be done."""
    first = F.when(F.col("done"), F.col("end_offset")).otherwise(F.col("start_offset"))
    return (runs.groupBy("topic", "partition").agg(F.min_by(first, "start_offset").alias("offset"))
            .withColumn("committed_at", F.current_timestamp()))
