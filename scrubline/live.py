"""Run the live cleaning job until it is stopped.

    python -m scrubline.live --brokers broker:9092 --topic posts.raw --out-topic posts.clean \\
        --stop-words /data/tables/stop_words.parquet --checkpoint hdfs:///shared/ck/clean
    python -m scrubline.live --folder /data/incoming --out-folder /data/clean --once \\
        --stop-words /data/tables/stop_words.parquet --checkpoint /shared/ck/clean

    python -m scrubline.live --settings job.json

The source is a Kafka topic or a folder of topic records in Parquet, the sink a
Kafka topic or a folder of JSON lines.  A settings file names these and any
further sinks, see ``scrubline.streaming.settings``.  A restart with the same
checkpoint goes on where the job stopped.  An interrupt or SIGTERM stops the job
with all its sinks.
"""

from __future__ import annotations

import argparse
import json
import signal
import sys
import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from scrubline.sources import read_kafka_topic, read_topic_table, stop_word_list
from scrubline.streaming.jobs import start_clean_message_stream
from scrubline.streaming.settings import read_settings, start_job


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="scrubline.live", description=__doc__.splitlines()[0])
    parser.add_argument("--settings", help="JSON file that describes source, word list, checkpoint and sinks")
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--topic", help="Kafka topic to read")
    source.add_argument("--folder", help="folder of topic records to read")
    sink = parser.add_mutually_exclusive_group()
    sink.add_argument("--out-topic", help="Kafka topic to write")
    sink.add_argument("--out-folder", help="folder of JSON lines to write")
    parser.add_argument("--brokers", help="Kafka servers, host:port separated by commas")
    parser.add_argument("--stop-words", help="table with a word column")
    parser.add_argument("--checkpoint", help="stable folder on shared storage")
    parser.add_argument("--interval", default="10 seconds", help="time between micro-batches")
    parser.add_argument("--once", action="store_true", help="process what is there, then end")
    args = parser.parse_args(argv)
    single = (args.topic or args.folder, args.out_topic or args.out_folder, args.stop_words, args.checkpoint)
    if args.settings and any(single):
        parser.error("--settings takes the place of source, sink, --stop-words and --checkpoint")
    if not args.settings and not all(single):
        parser.error("needs --settings, or a source, a sink, --stop-words and --checkpoint")
    if (args.topic or args.out_topic) and not args.brokers:
        parser.error("Kafka topics need --brokers")
    return args


def wait_or_stop(query: StreamingQuery, stopping: threading.Event) -> None:
    """Wait until the query ends, or stop it once ``stopping`` is set."""
    while not query.awaitTermination(1):
        if stopping.is_set():
            query.stop()
            break


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    settings = None
    if args.settings:
        with open(args.settings, encoding="utf-8") as file:
            settings = json.load(file)
        read_settings(settings)
    stopping = threading.Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stopping.set())
    spark = SparkSession.builder.appName("scrubline live").getOrCreate()
    if settings:
        query = start_job(spark, settings, args.once)
    else:
        raw = (read_kafka_topic(spark, args.brokers, args.topic) if args.topic
               else read_topic_table(spark, args.folder, stream=True))
        kafka = {"kafka.bootstrap.servers": args.brokers, "topic": args.out_topic} if args.out_topic else None
        trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
        words = stop_word_list(spark.read.parquet(args.stop_words))
        query = start_clean_message_stream(raw, args.out_folder, args.checkpoint, words, trigger, kafka)
    wait_or_stop(query, stopping)
    return 0


if __name__ == "__main__":
    sys.exit(main())
