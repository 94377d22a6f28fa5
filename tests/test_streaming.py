"""Streaming jobs on small topic folders built by the tests: stream equals
batch, restarts on the same checkpoint neither lose nor repeat records, and
keyed sinks stay one row per key under replays.  The messages are made up
for the tests."""

import datetime as dt
import json
import os
from collections import Counter

from pyspark.sql import functions as F

import textmodel as M
from scrubline.operators import cleaning, counting
from scrubline.sources.topic import RAW_SCHEMA, parse_messages, read_topic_table
from scrubline.streaming import jobs, sinks

STOP = ["i", "the", "is", "of", "it", "that", "this", "to", "a", "an", "do", "not", "can", "what"]
TEXTS = [
    "RT @bob: Spark is great https://t.co/abc123",
    "I don't think that's cooo",
    "u r k im id ya",
    "Start the report",
    "The art of it",
    "This sux, NOOO!",
    "Spark spark STREAMS 2024",
]
T0 = dt.datetime(2026, 6, 1, 10, 0, 0)


def payloads():
    out = [json.dumps({"author_id": str(i + 1), "text": t}).encode() for i, t in enumerate(TEXTS)]
    out.append(json.dumps({"author_id": "8", "text": None}).encode())
    out.append(b"not json")
    return out


def records(start_offset=0, part=0, repeat_last=False):
    rows = []
    for i, p in enumerate(payloads()):
        rows.append((None, p, "t", part, start_offset + i, T0 + dt.timedelta(minutes=37 * i), 0))
    if repeat_last:
        rows.append(rows[0])
    return rows


def write_part(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return read_topic_table(spark, folder, stream=True, options={"maxFilesPerTrigger": "1"})


def batch_values(spark, folder):
    raw = spark.read.parquet(folder)
    kept = cleaning.clean_messages(parse_messages(raw), STOP)
    return Counter(json.dumps(json.loads(r[0]), sort_keys=True)
                   for r in kept.select(F.to_json(F.struct("author_id", "text"))).collect())


def sink_values(spark, path):
    return Counter(json.dumps(json.loads(r[0]), sort_keys=True) for r in spark.read.text(path).collect())


def test_stream_equals_batch_and_restart(spark, scratch):
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    write_part(spark, src, records(0))
    write_part(spark, src, records(100, 1))
    jobs.start_clean_message_stream(stream(spark, src), out, ck, STOP).awaitTermination()
    got = sink_values(spark, out)
    assert got == batch_values(spark, src)
    assert sum(got.values()) == 10
    assert all(json.loads(v)["text"] for v in got)
    # Restart on the same checkpoint without new data: nothing is added.
    jobs.start_clean_message_stream(stream(spark, src), out, ck, STOP).awaitTermination()
    assert sink_values(spark, out) == got
    # Records that arrive while stopped are read after the restart.
    write_part(spark, src, records(200, 2))
    jobs.start_clean_message_stream(stream(spark, src), out, ck, STOP).awaitTermination()
    assert sink_values(spark, out) == batch_values(spark, src)
    expect = {json.dumps({"author_id": "1", "text": "spark great"}, sort_keys=True): 3}
    assert {k: v for k, v in sink_values(spark, out).items() if k in expect} == expect


def test_keyed_sinks_replay_safe(spark, scratch):
    src, table, kv, ck1, ck2 = (os.path.join(scratch, n) for n in ("src", "table", "kv", "ck1", "ck2"))
    write_part(spark, src, records(0, repeat_last=True))
    write_part(spark, src, records(0))  # the same positions delivered again
    jobs.start_keyed_table(stream(spark, src), table, ck1, STOP).awaitTermination()
    jobs.start_key_value_store(stream(spark, src), kv, ck2, STOP).awaitTermination()
    t = sinks.read_keyed(spark, table, ["id"]).collect()
    k = sinks.read_keyed(spark, kv, ["id"], fmt="json", schema="id STRING, author_id STRING, text STRING").collect()
    assert len(t) == len({r["id"] for r in t}) == 5
    assert {tuple(r) for r in t} == {(r["id"], r["author_id"], r["text"]) for r in k}
    # Replaying a batch id rewrites the same folder: content unchanged.
    run = os.path.join(table, f"run={sinks.checkpoint_run(spark, ck1)}")
    first = spark.read.parquet(os.path.join(run, "batch=0"))
    batch0 = spark.createDataFrame(first.collect(), first.schema)
    sinks.write_batch(batch0, run, 0)
    assert sorted(map(tuple, sinks.read_keyed(spark, table, ["id"]).collect())) == sorted(map(tuple, t))


def test_word_count_stream_matches_batch(spark, scratch):
    src, counts, ck = (os.path.join(scratch, n) for n in ("src", "counts", "ck"))
    write_part(spark, src, records(0))
    jobs.start_word_count(stream(spark, src), counts, ck, STOP).awaitTermination()
    write_part(spark, src, records(50, 1))
    jobs.start_word_count(stream(spark, src), counts, ck, STOP).awaitTermination()
    got = {r["word"]: r["count"] for r in sinks.read_keyed(spark, counts, ["word"]).collect()}
    raw = spark.read.parquet(src)
    want = {r["word"]: r["count"] for r in counting.cleaned_word_count(
        cleaning.clean_messages(parse_messages(raw), STOP)).collect()}
    assert got == want and got["spark"] == 6


def test_author_counts_and_fan_out(spark, scratch):
    src = os.path.join(scratch, "src")
    write_part(spark, src, records(0))
    write_part(spark, src, records(10, 1))
    p = lambda n: os.path.join(scratch, n)
    jobs.start_author_counts(stream(spark, src), p("authors"), p("ck1"), STOP).awaitTermination()
    authors = {r["author_id"]: r["kept"] for r in sinks.read_keyed(spark, p("authors"), ["author_id"]).collect()}
    assert authors == {"1": 2, "2": 2, "4": 2, "6": 2, "7": 2}
    jobs.start_fan_out(stream(spark, src), p("topic"), p("table"), p("kv"), p("ck2"), STOP).awaitTermination()
    topic = {(json.loads(r[0]).get("author_id"), json.loads(r[0])["text"]) for r in spark.read.text(p("topic")).collect()}
    table = {(r["author_id"], r["text"]) for r in sinks.read_keyed(spark, p("table"), ["id"]).collect()}
    kv = {(r["author_id"], r["text"]) for r in sinks.read_keyed(
        spark, p("kv"), ["id"], fmt="json", schema="id STRING, author_id STRING, text STRING").collect()}
    assert topic == table == kv and len(topic) == 5


def test_drop_replayed_across_batches(spark, scratch):
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    write_part(spark, src, records(0))
    write_part(spark, src, records(0) + records(20))
    jobs.start_drop_replayed(stream(spark, src), out, ck).awaitTermination()
    got = spark.read.parquet(out).collect()
    assert len(got) == len({(r["topic"], r["partition"], r["offset"]) for r in got}) == 18


def test_keyed_sink_survives_a_new_checkpoint(spark, scratch):
    old, new, table = (os.path.join(scratch, n) for n in ("old", "new", "table"))
    write_part(spark, old, records(0))
    write_part(spark, new, records(4))  # overlaps with the last of the old positions
    jobs.start_keyed_table(stream(spark, old), table, os.path.join(scratch, "ck1"), STOP).awaitTermination()
    before = {r["id"]: r["text"] for r in sinks.read_keyed(spark, table, ["id"]).collect()}
    jobs.start_keyed_table(stream(spark, new), table, os.path.join(scratch, "ck2"), STOP).awaitTermination()
    after = {r["id"]: r["text"] for r in sinks.read_keyed(spark, table, ["id"]).collect()}
    fresh = {r["id"]: r["text"] for r in jobs.cleaned_records(spark.read.parquet(new), STOP).collect()}
    assert after == {**before, **fresh} and len(after) > len(fresh)


def test_windowed_word_count_counts_late_records(spark, scratch):
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    text = json.dumps({"author_id": "9", "text": "closing message words"}).encode()
    write_part(spark, src, [(None, text, "t", 0, 99, T0 + dt.timedelta(days=2), 0)])
    write_part(spark, src, records(0))
    write_part(spark, src, [(None, text, "t", 0, 100, dt.datetime(1969, 12, 31, 23, 59, 59), 0)])
    jobs.start_windowed_word_count(stream(spark, src), out, ck, STOP).awaitTermination()
    got = jobs.read_windowed_word_count(spark, out).collect()
    want = counting.cleaned_word_count(cleaning.clean_messages(parse_messages(spark.read.parquet(src)), STOP)).collect()
    assert sum(r["count"] for r in got) == sum(r["count"] for r in want)
    assert sum(r["count"] for r in got if r["word"] == "closing") == 2
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(hours=1) for r in got)


def test_closed_windows_leave_the_state_and_take_corrections(spark, scratch):
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    day = dt.timedelta(days=1)

    def message(text, offset, ts):
        return (None, json.dumps({"author_id": "9", "text": text}).encode(), "t", 0, offset, ts, 0)

    def run(*rows):
        write_part(spark, src, list(rows))
        query = jobs.start_windowed_word_count(stream(spark, src), out, ck, STOP)
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]
    words = [f"{a}{b}word" for a in "abcdefgh" for b in "stuvwxyz"]
    many = run(message(" ".join(words), 0, T0))
    assert run(message("early words", 1, T0 + 2 * day)) < many
    run(message(f"late {words[0]} {words[0]}", 2, T0), message("early again", 3, T0 + 2 * day))
    got = {(r["window_start"].day, r["word"]): (r["count"], r["late"])
           for r in jobs.read_windowed_word_count(spark, out).collect()}
    assert got == {**{(1, w): (1, 0) for w in words}, (1, words[0]): (3, 2), (1, "late"): (1, 1),
                   (3, "early"): (2, 0), (3, "words"): (1, 0), (3, "again"): (1, 0)}


def test_resume_from_commits_stream(spark, scratch):
    from scrubline.sources.commits import latest_committed_offsets
    src, out, log, ck = (os.path.join(scratch, n) for n in ("src", "out", "log", "ck"))
    write_part(spark, src, records(0, 0) + records(0, 1))
    commits = spark.createDataFrame(
        [("t", 0, 3, T0), ("t", 0, 6, T0 + dt.timedelta(hours=1)), ("t", 0, 2, T0 + dt.timedelta(hours=2))],
        "topic string, partition int, offset bigint, committed_at timestamp")
    eff = latest_committed_offsets(commits)
    jobs.start_resume_from_commits(stream(spark, src), eff, out, log, ck, STOP).awaitTermination()
    got = {(r["partition"], r["offset"]) for r in spark.read.parquet(out).collect()}
    kept_offsets = {0, 1, 3, 5, 6}  # offsets of the messages that survive cleaning
    assert got == {(0, o) for o in kept_offsets if o >= 2} | {(1, o) for o in kept_offsets}
    new = {r["partition"]: r["offset"] for r in spark.read.parquet(log).collect()}
    assert new == {0: 9, 1: 9}


def test_resuming_without_the_old_checkpoint_keeps_earlier_output(spark, scratch):
    from scrubline.sources.commits import latest_committed_offsets
    old, src, out, log = (os.path.join(scratch, n) for n in ("old", "src", "out", "log"))
    write_part(spark, old, records(0, 0))
    none = spark.createDataFrame([], "topic string, partition int, offset bigint, committed_at timestamp")
    jobs.start_resume_from_commits(stream(spark, old), none, out, log, os.path.join(scratch, "ck1"), STOP).awaitTermination()
    write_part(spark, src, records(0, 0) + records(9, 0))
    eff = latest_committed_offsets(spark.read.parquet(log).select(none.columns))
    jobs.start_resume_from_commits(stream(spark, src), eff, out, log, os.path.join(scratch, "ck2"), STOP).awaitTermination()
    got = [r["offset"] for r in spark.read.parquet(out).collect()]
    assert sorted(got) == [0, 1, 3, 5, 6, 9, 10, 12, 14, 15]
    assert sorted(r["offset"] for r in spark.read.parquet(log).collect()) == [9, 18]


def test_kafka_options_and_starting_offsets(spark):
    from scrubline.sources.commits import kafka_starting_offsets, latest_committed_offsets
    from scrubline.sources.topic import kafka_source_options
    opts = kafka_source_options("b:9092", "social.posts.raw", options={"maxOffsetsPerTrigger": "1000"})
    assert opts == {"kafka.bootstrap.servers": "b:9092", "subscribe": "social.posts.raw",
                    "startingOffsets": "earliest", "failOnDataLoss": "false", "maxOffsetsPerTrigger": "1000"}
    commits = spark.createDataFrame(
        [("t", 0, 10, T0), ("t", 0, 7, T0 + dt.timedelta(hours=1)), ("t", 1, 3, T0), ("t", 1, 3, T0)],
        "topic string, partition int, offset bigint, committed_at timestamp")
    assert json.loads(kafka_starting_offsets(latest_committed_offsets(commits))) == {"t": {"0": 7, "1": 3}}


def test_compacted_store_keeps_its_rows_and_takes_newer_ones(spark, scratch):
    src, table, small, ck = (os.path.join(scratch, n) for n in ("src", "table", "small", "ck"))
    write_part(spark, src, records(0, 0))
    jobs.start_word_count(stream(spark, src), table, ck, STOP).awaitTermination()
    before = {r["word"]: r["count"] for r in sinks.read_keyed(spark, table, ["word"]).collect()}
    sinks.compact_keyed(spark, table, small, ["word"])
    assert {r["word"]: r["count"] for r in spark.read.parquet(small).collect()} == before
    write_part(spark, src, records(100, 0))
    jobs.start_word_count(stream(spark, src), small, ck, STOP).awaitTermination()
    after = {r["word"]: r["count"] for r in sinks.read_keyed(spark, small, ["word"]).collect()}
    assert after == {w: 2 * n for w, n in before.items()}


def test_live_command_on_folders(spark, scratch):
    from scrubline import live
    src, out, ck, words = (os.path.join(scratch, n) for n in ("src", "out", "ck", "words"))
    write_part(spark, src, records(0, 0))
    # More stop words than fit an IN expression.
    many = spark.range(120_000).selectExpr("concat('w', id) as word")
    many.unionByName(spark.createDataFrame([(w,) for w in STOP], "word string")).write.parquet(words)
    args = ["--folder", src, "--out-folder", out, "--checkpoint", ck, "--stop-words", words, "--once"]
    assert live.main(args) == 0
    want = jobs.cleaned_values(spark.read.parquet(src), STOP)
    assert Counter(r["value"] for r in spark.read.text(out).collect()) == Counter(r["value"] for r in want.collect())
    kafka = live.parse_args(["--brokers", "b:9092", "--topic", "raw", "--out-topic", "clean",
                             "--checkpoint", ck, "--stop-words", words])
    assert (kafka.topic, kafka.out_topic, kafka.brokers, kafka.once) == ("raw", "clean", "b:9092", False)
