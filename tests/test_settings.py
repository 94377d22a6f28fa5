"""The live job from settings: what is refused, what reaches a connector, and
how the job stops.  Messages and settings are made up for the tests."""

import json
import os
import signal
import threading
from collections import Counter

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from scrubline import live
from scrubline.streaming import jobs, settings, sinks
from test_streaming import STOP, records, write_part


def recorder():
    """Classes made in a function travel to Spark's workers whole."""
    class RecorderWriter(DataSourceWriter):
        def __init__(self, options, names, overwrite):
            self.options, self.names, self.overwrite = options, names, overwrite

        def write(self, iterator):
            import json
            import os
            import uuid
            rows = [dict(zip(self.names, row)) for row in iterator]
            folder = next(v for k, v in self.options.items() if k.lower() == "folder")
            with open(os.path.join(folder, uuid.uuid4().hex), "w", encoding="utf-8") as file:
                json.dump({"options": self.options, "overwrite": self.overwrite, "rows": rows}, file)
            return WriterCommitMessage()

    class Recorder(DataSource):
        """A store that notes the options and rows it is given under its option ``Folder``."""

        @classmethod
        def name(cls):
            return "recorder"

        def writer(self, schema, overwrite):
            return RecorderWriter(dict(self.options), schema.names, overwrite)
    return Recorder


def written(folder):
    return [json.loads(open(os.path.join(folder, name), encoding="utf-8").read()) for name in os.listdir(folder)]


def job(scratch, *extra):
    return {"source": {"format": "parquet", "options": {"path": f"{scratch}/src", "maxFilesPerTrigger": "1"}},
            "stop_words": f"{scratch}/words", "checkpoint": f"{scratch}/ck",
            "sinks": [{"name": "out", "kind": "topic", "format": "text", "options": {"path": f"{scratch}/out"}}, *extra]}


def test_faulty_settings_are_named_at_once():
    with pytest.raises(ValueError) as error:
        settings.read_settings({"source": {"format": "kafka", "options": {"subscribe": "t"}}, "sink": [], "sinks": [
            {"name": "a", "kind": "table", "options": {}}, {"name": "a", "kind": "heap", "format": "parquet"},
            {"kind": "topic", "format": "kafka", "options": {"kafka.bootstrap.servers": "b:1"}}, 7]})
    for part in ("source.options.kafka.bootstrap.servers is missing", "stop_words is missing", "checkpoint is missing",
                 "sink is unknown", "sinks[0].format is missing", "sinks[1].kind must", "sinks[1].options.path is missing",
                 "sinks[2].name is missing", "sinks[2].options.topic is missing", "the name a repeats", "sinks[3].kind must"):
        assert part in str(error.value)
    with pytest.raises(ValueError, match="sinks is missing"):
        settings.read_settings({"sinks": []})


def test_nothing_is_read_or_written_with_faulty_settings(spark, scratch):
    faulty = {**job(scratch), "stop_words": ""}
    with pytest.raises(ValueError, match="stop_words"):
        settings.start_job(spark, faulty)
    path = f"{scratch}/job.json"
    with open(path, "w", encoding="utf-8") as file:
        json.dump(faulty, file)
    with pytest.raises(ValueError, match="stop_words"):
        live.main(["--settings", path])
    assert os.listdir(scratch) == ["job.json"]


def test_one_command_feeds_connectors_with_their_options(spark, scratch):
    spark.dataSource.register(recorder())
    write_part(spark, f"{scratch}/src", records(0, 0))
    write_part(spark, f"{scratch}/src", records(100, 1, repeat_last=True))
    spark.createDataFrame([(w,) for w in STOP], "word string").write.parquet(f"{scratch}/words")
    stores = []
    for name, kind in (("store", "table"), ("cache", "key_value"), ("posts", "topic")):
        os.mkdir(f"{scratch}/{name}")
        stores.append({"name": name, "kind": kind, "format": "recorder", "options": {
            "Folder": f"{scratch}/{name}", "key.column": "id", "Keyspace": " Posts=1; ", "path": "not a folder"}})
    path = f"{scratch}/job.json"
    with open(path, "w", encoding="utf-8") as file:
        json.dump(job(scratch, *stores), file)
    before = [signal.getsignal(n) for n in (signal.SIGINT, signal.SIGTERM)]
    try:
        assert live.main(["--settings", path, "--once"]) == 0
    finally:
        for number, handler in zip((signal.SIGINT, signal.SIGTERM), before):
            signal.signal(number, handler)
    raw = spark.read.parquet(f"{scratch}/src")
    want = Counter(map(tuple, jobs.cleaned_records(raw, STOP).collect()))
    for store in stores[:2]:
        found = written(f"{scratch}/{store['name']}")
        lower = {k.lower(): v for k, v in store["options"].items()}
        assert all({k.lower(): v for k, v in f["options"].items()} == lower and not f["overwrite"] for f in found)
        assert Counter((r["id"], r["author_id"], r["text"]) for f in found for r in f["rows"]) == want
    values = Counter(r["value"] for r in jobs.cleaned_values(raw, STOP).collect())
    assert Counter(r["value"] for f in written(f"{scratch}/posts") for r in f["rows"]) == values
    assert Counter(r["value"] for r in spark.read.text(f"{scratch}/out").collect()) == values


def test_stopping_ends_all_sinks_and_a_restart_goes_on(spark, scratch):
    write_part(spark, f"{scratch}/src", records(0, 0))
    spark.createDataFrame([(w,) for w in STOP], "word string").write.parquet(f"{scratch}/words")
    own = job(scratch, {"name": "table", "kind": "table", "format": "parquet", "options": {"path": f"{scratch}/table"}})
    query = settings.start_job(spark, {**own, "interval": "100 milliseconds"})
    query.processAllAvailable()
    stopping = threading.Event()
    stopping.set()
    live.wait_or_stop(query, stopping)
    assert not query.isActive
    write_part(spark, f"{scratch}/src", records(50, 1))
    settings.start_job(spark, own, once=True).awaitTermination()
    want = {tuple(r) for r in jobs.cleaned_records(spark.read.parquet(f"{scratch}/src"), STOP).collect()}
    assert {tuple(r) for r in sinks.read_keyed(spark, f"{scratch}/table", ["id"]).select("id", "author_id", "text").collect()} == want
    assert spark.read.text(f"{scratch}/out").count() == len(want)
