"""Every batch job compared with a brute-force Python computation over the
same tables (sf0.01 and the small table set with nulls and repeats)."""

import datetime as dt
import json
import math
import os
import re
from collections import Counter

import pytest

import textmodel as M
from conftest import DATA
from querymodel import Model, json_members
from scrubline.plans import batch

FOLDERS = ["sf0.01", "odd"]
_models = {}


@pytest.fixture(params=FOLDERS)
def case(request):
    folder = os.path.join(DATA, request.param)
    if folder not in _models:
        _models[folder] = Model(folder)
    return folder, _models[folder]


def rows(df):
    return [tuple(r) for r in df.collect()]


def keyed(df, nkey=1):
    out = {}
    for r in df.collect():
        k = tuple(r[:nkey]) if nkey > 1 else r[0]
        assert k not in out, f"key {k} twice"
        out[k] = tuple(r[nkey:]) if len(r) - nkey > 1 else r[nkey]
    return out


TEXT_JOBS = {
    "lowercase_text": lambda s, stop: s.lower(),
    "remove_urls": lambda s, stop: M.URL.sub("", s),
    "remove_mentions": lambda s, stop: M.MENTION.sub("", s),
    "remove_punctuation": lambda s, stop: "".join(c for c in s if c not in M.PUNCT),
    "remove_digits": lambda s, stop: M.DIGIT.sub("", s),
    "keep_plain_words": lambda s, stop: M.keep_plain(s),
    "remove_noise": lambda s, stop: M.remove_noise(s),
    "expand_abbreviations": lambda s, stop: M.expand(s),
    "strip_non_ascii": lambda s, stop: M.strip_non_ascii(s),
    "remove_stop_words": lambda s, stop: M.remove_stop(s, stop),
}


@pytest.mark.parametrize("job", sorted(TEXT_JOBS))
def test_text_jobs(spark, case, job):
    folder, m = case
    got = Counter(rows(getattr(batch, job)(spark, folder)))
    fn = TEXT_JOBS[job]
    want = Counter((r["author_id"], None if r["text"] is None else fn(r["text"], m.stop)) for r in m.raw)
    assert got == want


def test_flag_blank_text(spark, case):
    folder, m = case
    got = Counter(rows(batch.flag_blank_text(spark, folder)))
    want = Counter()
    for r in m.raw:
        b = None if r["text"] is None else M.blank(r["text"])
        want[(r["author_id"], None if b is None else str(b), b)] += 1
    assert got == want


def test_filter_stop_word_tokens(spark, case):
    folder, m = case
    lower_stop = {w.lower() for w in m.stop}
    got = Counter((a, None if t is None else tuple(t)) for a, t in rows(batch.filter_stop_word_tokens(spark, folder)))
    want = Counter((r["author_id"], None if r["text"] is None else
                    tuple(t for t in r["text"].split() if t.lower() not in lower_stop)) for r in m.raw)
    assert got == want


def test_parse_decode_encode_id(spark, case):
    folder, m = case
    assert Counter(rows(batch.parse_messages(spark, folder))) == Counter((r["author_id"], r["text"]) for r in m.raw)
    assert Counter(v for (v,) in rows(batch.decode_payload(spark, folder))) == Counter(M.decode(r["value"]) for r in m.raw)
    enc = Counter(json.dumps(json_members(v)) for (v,) in rows(batch.encode_messages(spark, folder)))
    want = Counter(json.dumps([p for p in (("author_id", r["author_id"]), ("text", r["text"])) if p[1] is not None])
                   for r in m.raw)
    assert enc == want
    ids = Counter(rows(batch.add_record_id(spark, folder)))
    assert ids == Counter((r["id"], r["author_id"], r["text"]) for r in m.raw)
    topic = Counter(rows(batch.read_message_topic(spark, folder)))
    assert topic == Counter((r["topic"], r["partition"], r["offset"], r["ts"], r["author_id"], r["text"]) for r in m.raw)


def test_validation(spark, case):
    folder, m = case
    got = Counter(rows(batch.quarantine_bad_messages(spark, folder).select("topic", "partition", "offset", "value", "reason")))
    want = Counter((r["topic"], r["partition"], r["offset"], M.decode(r["value"]), M.reason(r["value"]))
                   for r in m.raw if M.reason(r["value"]) is not None)
    assert got == want
    report = keyed(batch.payload_validation_report(spark, folder))
    assert report == dict(Counter(M.reason(r["value"]) or "ok" for r in m.raw))
    assert sum(report.values()) == len(m.raw)


def test_drop_empty_and_clean(spark, case):
    folder, m = case
    got = Counter(rows(batch.drop_empty_text(spark, folder)))
    assert got == Counter((r["author_id"], r["text"]) for r in m.raw if r["text"])
    clean = Counter(rows(batch.clean_text(spark, folder)))
    assert clean == m.clean_text()
    assert all(re.fullmatch(r"[a-z]+( [a-z]+)*", t) for _, t in clean)


def test_word_counts(spark, case):
    folder, m = case
    wc = keyed(batch.word_count_after_cleaning(spark, folder))
    assert wc == dict(m.word_count())
    top = keyed(batch.top_words_after_cleaning(spark, folder))
    assert top == m.top(m.word_count(), 100)
    per = keyed(batch.word_count_per_author(spark, folder), 2)
    assert per == dict(m.word_count_per_author())
    assert keyed(batch.author_vocabulary_size(spark, folder)) == m.vocabulary()
    tok = Counter(w for (w,) in rows(batch.tokenize_words(spark, folder)))
    want = Counter(w for r in m.raw if r["text"] is not None for w in re.split(r"[ \t\n\x0b\f\r]+", r["text"]) if w)
    assert tok == want
    assert keyed(batch.count_words(spark, folder)) == dict(want)


def test_author_reports(spark, case):
    folder, m = case
    assert keyed(batch.cleaning_drop_report(spark, folder)) == m.drop_report()
    report = m.drop_report()
    kept = Counter({a: v[2] for a, v in report.items() if a is not None})
    want = {a: (v, report[a][0], rank) for a, (v, rank) in m.top(kept, 20).items()}
    assert keyed(batch.top_authors_by_kept_messages(spark, folder)) == want
    assert keyed(batch.noise_counts_per_author(spark, folder)) == m.noise_counts()
    assert keyed(batch.author_activity_span(spark, folder)) == m.activity()


def test_hourly(spark, case):
    folder, m = case
    assert keyed(batch.hourly_message_counts(spark, folder)) == m.hourly()
    assert keyed(batch.trending_words_per_hour(spark, folder), 2) == m.trending()
    approx = keyed(batch.approx_distinct_authors_per_hour(spark, folder))
    exact = m.hourly()
    assert set(approx) == set(exact)
    for h, est in approx.items():
        n = exact[h][2]
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n


def test_rule_hits(spark, case):
    folder, m = case
    assert keyed(batch.abbreviation_rule_hits(spark, folder)) == m.rule_hits()


def test_offsets_and_records(spark, case):
    folder, m = case
    assert keyed(batch.late_record_report(spark, folder), 2) == m.late()
    assert keyed(batch.retried_payloads(spark, folder), 3) == m.retried()
    eff = keyed(batch.latest_committed_offsets(spark, folder), 2)
    assert {k: (v[1], v[0]) for k, v in eff.items()} == m.commits()
    assert keyed(batch.consumer_lag_per_partition(spark, folder), 2) == m.lag()
    assert keyed(batch.resume_from_committed_offsets(spark, folder), 3) == m.resume()


def test_backfill_family(spark, case):
    folder, m = case
    bf = batch.backfill_clean_messages(spark, folder)
    got = {r["id"]: (r["topic"], r["partition"], r["offset"], r["ts"], r["author_id"], r["text"]) for r in bf.collect()}
    assert got == m.backfill()
    export = keyed(batch.export_cleaned_by_day(spark, folder).select("id", "day", "author_id", "text"))
    assert export == {i: (v[3].date(), v[4], v[5]) for i, v in m.backfill().items()}
    sample = rows(batch.sample_cleaned_messages(spark, folder))
    n = len(got)
    ids = [r[0] for r in sample]
    assert len(set(ids)) == len(ids)
    assert all((i, a, t) == (i, got[i][4], got[i][5]) for i, a, t in sample)
    assert abs(len(sample) - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 1
    assert rows(batch.sample_cleaned_messages(spark, folder)) == sample or \
        sorted(rows(batch.sample_cleaned_messages(spark, folder))) == sorted(sample)


def test_store_jobs(spark, case):
    folder, m = case
    re_ = keyed(batch.reclean_message_store(spark, folder))
    assert re_ == {i: (o, n, o != n) for i, (o, n) in m.reclean().items()}
    assert keyed(batch.clean_to_fixed_point(spark, folder)) == m.fixed_point()
    assert keyed(batch.store_drift_report(spark, folder)) == m.drift()
    up = batch.upsert_message_store(spark, folder)
    got = {r["id"]: (r["author_id"], r["text"]) for r in up.collect()}
    assert got == m.upsert()
    stored = {s["id"]: s["written_at"] for s in m.store()}
    fresh = m.backfill()
    for r in up.collect():
        if r["id"] not in fresh:
            assert r["written_at"] == stored[r["id"]].astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_documents(spark, sf001):
    docs = __import__("querymodel").table(sf001, "documents")
    stop = M.load_stop(r["word"] for r in __import__("querymodel").table(sf001, "stop_words"))
    want = {}
    for d in docs:
        c = M.clean_pass(d["text"], stop)
        if c:
            want[str(d["doc_id"])] = c
    got = keyed(batch.clean_documents(spark, sf001))
    assert got == want
    wc = keyed(batch.document_word_count(spark, sf001))
    assert wc == dict(Counter(w for t in want.values() for w in t.split(" ")))


def test_lexicons(spark, case):
    folder, m = case
    assert keyed(batch.resolve_pos_lexicon(spark, folder)) == m.pos()
    assert keyed(batch.resolve_lemma_lexicon(spark, folder), 2) == m.lemmas()
    sw = {w for (w,) in rows(batch.load_stop_words(spark, folder))}
    assert sw == m.stop


def test_lexical_jobs(spark, case):
    folder, m = case
    pos = m.pos()
    tags = keyed(batch.tag_tokens(spark, folder), 2)
    want = {}
    for i, v in m.backfill().items():
        for p, w in enumerate(v[5].split(" ")):
            want[(i, p)] = (w, pos[w][0] if w in pos else "NN")
    assert tags == want
    assert Counter(rows(batch.keep_content_words(spark, folder))) == m.content_words()
    cwc = keyed(batch.content_word_count(spark, folder))
    assert cwc == dict(Counter(w for (a, t), n in m.content_words().items() for w in t.split() for _ in range(n)))
    lem = Counter(rows(batch.lemmatize_text(spark, folder)))
    assert lem == m.lemmatized()
    lwc = keyed(batch.lemma_word_count(spark, folder))
    assert lwc == dict(Counter(w for (a, t), n in m.lemmatized().items() for w in t.split() for _ in range(n)))


def test_sketches(spark, case):
    folder, m = case
    wc = m.word_count()
    (est,) = rows(batch.approx_distinct_words(spark, folder))[0]
    assert abs(est - len(wc)) <= 0.05 * len(wc)
    n = sum(wc.values())
    top = keyed(batch.approx_top_words(spark, folder))
    for w, c in wc.items():
        if c >= 0.01 * n:
            assert w in top
        if c < 0.005 * n:
            assert w not in top
    for w, e in top.items():
        assert abs(e - wc[w]) <= 0.05 * wc[w]
    lengths = sorted(len(r["text"]) for r in m.raw if r["text"] is not None)
    k = len(lengths)
    for q, v in rows(batch.approx_text_length_quantiles(spark, folder)):
        assert sum(1 for x in lengths if x <= v) >= (q - 0.005) * k
        assert sum(1 for x in lengths if x >= v) >= (1 - q - 0.005) * k


def test_stage_survival_and_mentions(spark, case):
    folder, m = case
    got = {r[0]: (r[1], r[2]) for r in rows(batch.cleaning_stage_survival(spark, folder))}
    texts = [r["text"] for r in m.raw if r["text"] is not None]
    s1 = [M.remove_noise(t) for t in texts]
    s2 = [M.expand(t) for t in s1]
    s3 = [M.remove_stop(t, m.stop) for t in s2]
    assert got == {0: ("input", len(texts)), 1: ("remove_noise", sum(1 for t in s1 if t)),
                   2: ("expand_abbreviations", sum(1 for t in s2 if t)),
                   3: ("remove_stop_words", sum(1 for t in s3 if t))}
    assert got[3][1] == sum(m.clean_text().values())
    mentions = keyed(batch.mentioned_accounts(spark, folder))
    want = Counter(x.group(0)[1:] for t in texts for x in M.MENTION.finditer(M.URL.sub("", t.lower())))
    assert mentions == dict(want)


def test_export_rerun_replaces(spark, scratch):
    import datetime as dt
    from scrubline.operators import records
    from scrubline.runtime import latest_run
    rows = spark.createDataFrame(
        [(dt.datetime(1969, 12, 31, 23, 59, 59, 999000), "a", "1", "x"), (dt.datetime(2026, 6, 1, 5), "b", None, "y")],
        "ts timestamp, id string, author_id string, text string")
    path = os.path.join(scratch, "export")
    first = records.export_by_day(rows, path)
    second = records.export_by_day(rows, path)
    assert first != second == latest_run(spark, path)
    got = sorted((str(r["day"]), r["id"]) for r in spark.read.parquet(latest_run(spark, path)).collect())
    assert got == [("1969-12-31", "a"), ("2026-06-01", "b")]


@pytest.mark.parametrize("block", [7, 64, 1000])
def test_late_records_across_offset_blocks(spark, case, block):
    from scrubline.operators import records
    from scrubline.plans.tables import read_table
    folder, m = case
    got = keyed(records.late_records(read_table(spark, folder, "raw_messages"), block=block), 2)
    assert got == m.late()


def test_split_valid_partitions_records(spark, case):
    from scrubline.operators import records
    from scrubline.plans.tables import read_table
    folder, m = case
    raw = read_table(spark, folder, "raw_messages")
    valid, bad = records.split_valid(raw)
    got_valid = Counter((r["partition"], r["offset"], r["value"]) for r in valid.collect())
    assert got_valid == Counter((r["partition"], r["offset"], r["value"]) for r in m.raw if M.reason(r["value"]) is None)
    assert valid.columns == raw.columns
    assert valid.count() + bad.count() == len(m.raw)


def test_resume_goes_on_where_the_last_run_ended(spark, sf001, scratch):
    log = os.path.join(scratch, "commits")
    first = batch.resume_from_committed_offsets(spark, sf001, log)
    assert first.count() == batch.resume_from_committed_offsets(spark, sf001).count() > 0
    assert batch.resume_from_committed_offsets(spark, sf001, log).count() == 0
