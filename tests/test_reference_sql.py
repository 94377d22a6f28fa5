"""Jobs compared with their DuckDB reference SQL over the same tables."""

import os
from collections import Counter

import duckdb
import pytest

from conftest import DATA
from scrubline.plans import batch
from scrubline.plans.sql import reference_sql

TABLES = ["raw_messages", "committed_offsets", "stop_words", "pos_lexicon", "lemma_lexicon"]


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, folder, job):
    path = os.path.join(DATA, folder)
    want = Counter(tuple(norm(v) for v in r) for r in duck(path, reference_sql()[job]))
    got = Counter(tuple(norm(v) for v in r) for r in getattr(batch, job)(spark, path).collect())
    assert got == want
