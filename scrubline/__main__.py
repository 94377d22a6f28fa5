"""Run one batch job over a folder of tables and write its result.

    python -m scrubline word_count_after_cleaning /data/tables /data/out/word_count
    spark-submit --py-files scrubline.zip scrubline/__main__.py clean_text /data/tables /data/out/clean
    python -m scrubline --list

The output folder must not exist yet; nothing is overwritten.

The session's ``spark.checkpoint.dir`` must name a shared folder (jobs that
write or iterate keep their intermediate tables there).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from scrubline.plans import batch

# Helpers of the batch module that are inputs to jobs, not jobs themselves.
_NOT_JOBS = {"raw_records", "stop_words", "messages", "cleaned", "cleaned_with_position", "backfill_rows",
             "resolved_pos", "resolved_lemmas", "message_store"}


def jobs() -> dict:
    """Job name -> function(spark, tables) of the batch module."""
    out = {}
    for name, fn in inspect.getmembers(batch, inspect.isfunction):
        if name.startswith("_") or name in _NOT_JOBS or fn.__module__ != batch.__name__:
            continue
        needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
        if needed == ["spark", "tables"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scrubline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <name>.parquet tables")
    parser.add_argument("out", nargs="?", help="folder to write the result to (parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables or not args.out:
        parser.error("give a job from --list, a tables folder and an output folder")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"scrubline {args.job}").getOrCreate()
    registry[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
