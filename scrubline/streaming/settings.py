"""The live job described by settings: its source, word list, checkpoint and sinks.

    {"source": {"format": "kafka", "options": {"kafka.bootstrap.servers": "broker:9092", "subscribe": "posts.raw"}},
     "stop_words": "/data/tables/stop_words.parquet",
     "checkpoint": "hdfs:///shared/ck/clean",
     "interval": "10 seconds",
     "sinks": [
       {"name": "clean", "kind": "topic", "format": "kafka",
        "options": {"kafka.bootstrap.servers": "broker:9092", "topic": "posts.clean"}},
       {"name": "archive", "kind": "table", "format": "org.apache.spark.sql.cassandra",
        "options": {"keyspace": "posts", "table": "messages"}},
       {"name": "cache", "kind": "key_value", "format": "org.apache.spark.sql.redis",
        "options": {"table": "messages", "key.column": "id"}}]}

A format is the name of any Spark connector on the cluster; its options reach it
as they are.  ``interval`` may be left out.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scrubline.sources.topic import RAW_SCHEMA
from scrubline.sources.wordlists import stop_word_list
from scrubline.streaming.jobs import start_sinks
from scrubline.streaming.sinks import FOLDER_FORMATS, KINDS, Sink

INTERVAL = "10 seconds"
_SUBSCRIPTIONS = ("subscribe", "subscribePattern", "assign")


@dataclass(frozen=True)
class JobSettings:
    source_format: str
    source_options: dict[str, str]
    stop_words: str
    checkpoint: str
    sinks: tuple[Sink, ...]
    interval: str = INTERVAL


def _connector(values: object, place: str, wanted: dict[str, tuple[tuple[str, ...], ...]],
               faults: list[str]) -> tuple[str, dict[str, str]]:
    """Format and options of a source or sink; notes what is missing or odd in
    ``faults``.  Of each tuple in ``wanted`` for its format, one option must be there."""
    values = values if isinstance(values, Mapping) else {}
    fmt, options = values.get("format"), values.get("options", {})
    if not isinstance(fmt, str) or not fmt:
        faults.append(f"{place}.format is missing")
        fmt = ""
    if not isinstance(options, Mapping) or not all(isinstance(x, str) for pair in options.items() for x in pair):
        faults.append(f"{place}.options must hold strings")
        options = {}
    needed = wanted.get(fmt, (("path",),) if fmt in FOLDER_FORMATS else ())
    faults += [f"{place}.options.{names[0]} is missing" for names in needed if not any(options.get(n) for n in names)]
    return fmt, dict(options)


def read_settings(values: Mapping[str, object]) -> JobSettings:
    """Check the settings and give them as an object.  Raises one ValueError
    that names everything missing, unknown or contradictory."""
    faults = [f"{name} is unknown" for name in values.keys() - {"source", "stop_words", "checkpoint", "interval", "sinks"}]
    servers = ("kafka.bootstrap.servers",)
    source = _connector(values.get("source"), "source", {"kafka": (servers, _SUBSCRIPTIONS)}, faults)
    for name in ("stop_words", "checkpoint"):
        if not isinstance(values.get(name), str) or not values[name]:
            faults.append(f"{name} is missing")
    listed = values.get("sinks")
    if not isinstance(listed, list) or not listed:
        faults.append("sinks is missing")
        listed = []
    found = []
    for i, own in enumerate(listed):
        place = f"sinks[{i}]"
        fmt, options = _connector(own, place, {"kafka": (servers, ("topic",))}, faults)
        own = own if isinstance(own, Mapping) else {}
        if not isinstance(own.get("name"), str) or not own["name"]:
            faults.append(f"{place}.name is missing")
        if own.get("kind") not in KINDS:
            faults.append(f"{place}.kind must be one of {', '.join(KINDS)}")
        found.append(Sink(own.get("name"), own.get("kind"), fmt, options))
    faults += [f"sinks: the name {n} repeats" for n in sorted({s.name for s in found if s.name and [x.name for x in found].count(s.name) > 1})]
    paths = [s.options["path"].rstrip("/") for s in found if s.format in FOLDER_FORMATS and s.options.get("path")]
    faults += [f"sinks: two sinks write to {p}" for p in sorted({p for p in paths if paths.count(p) > 1})]
    if faults:
        raise ValueError("settings: " + "; ".join(sorted(faults)))
    return JobSettings(*source, values["stop_words"], values["checkpoint"], tuple(found), str(values.get("interval", INTERVAL)))


def read_source(spark: SparkSession, settings: JobSettings) -> DataFrame:
    """The source as a stream of topic records.  Folders have the topic's columns."""
    reader = spark.readStream.format(settings.source_format).options(**settings.source_options)
    if settings.source_format in FOLDER_FORMATS:
        reader = reader.schema(RAW_SCHEMA)
    return reader.load()


def start_job(spark: SparkSession, values: Mapping[str, object], once: bool = False) -> StreamingQuery:
    """Start the live job that ``values`` describe: one cleaned stream feeds all
    sinks, and stopping the returned query stops them all.  A later start with
    the same checkpoint goes on where this one ended.

    Faulty settings raise an error before anything is read or written.  With
    ``once`` the job ends when it has processed what is there."""
    settings = read_settings(values)
    words = stop_word_list(spark.read.parquet(settings.stop_words))
    trigger = {"availableNow": True} if once else {"processingTime": settings.interval}
    return start_sinks(read_source(spark, settings), settings.sinks, settings.checkpoint, words, trigger)
