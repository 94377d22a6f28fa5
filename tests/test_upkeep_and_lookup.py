"""Store upkeep, look-up tables and reports compared with a brute-force Python
computation over the same tables."""

import json
import math
import os
import random
from collections import Counter, defaultdict

import pytest

import textmodel as M
from conftest import DATA
from querymodel import Model, table
from scrubline.functions.messages import repaired_message
from scrubline.operators import corrections, lookup, records, search, store
from scrubline.plans import batch


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = os.path.join(DATA, request.param)
    return folder, Model(folder)


def once(rows, size=1):
    found = {tuple(r)[:size]: tuple(r)[size:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_repair_store_gaps(spark, case, scratch):
    folder, m = case
    commits, stored = m.commits(), {s["id"] for s in m.store()}
    want = {(i,): (v[4], v[5]) for i, v in m.backfill().items()
            if (v[0], v[1]) in commits and v[2] < commits[(v[0], v[1])][1] and i not in stored}
    missing = batch.repair_store_gaps(spark, folder, f"{scratch}/store")
    assert once(missing.collect()) == want
    repaired = spark.read.parquet(f"{scratch}/store")
    assert store.missing_messages(repaired, missing).count() == 0
    old = spark.read.parquet(f"{folder}/message_store.parquet")
    assert repaired.count() == old.count() + len(want)
    assert old.exceptAll(repaired.select(*old.columns)).count() == 0


def test_build_search_index(spark, case, scratch):
    folder, m = case
    messages = {i: Counter(v[5].split(" ")) for i, v in m.backfill().items()}
    holding = Counter(w for words in messages.values() for w in words)
    got = once(batch.build_search_index(spark, folder, f"{scratch}/index").collect(), 2)
    assert set(got) == {(w, i) for i, words in messages.items() for w in words}
    for (w, i), (occurrences, n, weight) in got.items():
        assert (occurrences, n) == (messages[i][w], holding[w])
        assert weight == pytest.approx(occurrences * math.log(len(messages) / n))
    word = holding.most_common(3)[-1][0]
    found = [(r["weight"], r["id"]) for r in search.search(spark, f"{scratch}/index", word, 10**6).collect()]
    assert sorted(found, key=lambda x: (-x[0], x[1])) == found and {i for _, i in found} == {i for w, i in got if w == word}
    assert search.search(spark, f"{scratch}/index", "no such word").count() == 0


def test_one_key_is_read_from_one_shelf(spark, scratch):
    rows = spark.range(20_000).selectExpr("concat('k', id % 700) as name", "id")
    lookup.write_shelved(rows.union(spark.sql("select cast(null as string), 1L")), f"{scratch}/t", "name", "id")
    one = lookup.read_shelved(spark, f"{scratch}/t", "name", "k8")
    assert sorted(r["id"] for r in one.collect()) == list(range(8, 20_000, 700))
    plan = one._jdf.queryExecution().executedPlan()
    assert "PartitionFilters: [isnotnull(shelf" in plan.toString() and "EqualTo(name,k8)" in plan.toString()


def test_recent_messages_per_author(spark, case, scratch):
    folder, m = case
    per = defaultdict(list)
    for i, (topic, partition, offset, ts, author, text) in m.backfill().items():
        if author is not None:
            per[author].append((ts, offset, partition, topic, i, text))
    want = {(a, k + 1): (r[4], r[0], r[5]) for a, own in per.items() for k, r in enumerate(sorted(own, reverse=True)[:10])}
    got = once(batch.recent_messages_per_author(spark, folder, f"{scratch}/recent").collect(), 2)
    assert {k: (v[0], v[1].replace(tzinfo=None), v[2]) for k, v in got.items()} == want
    author = next(iter(per))
    one = lookup.read_shelved(spark, f"{scratch}/recent", "author_id", author).collect()
    assert {(r["rank"], r["id"]) for r in one} == {(k, v[0]) for (a, k), v in want.items() if a == author}


def test_authors_are_cut_before_the_shuffle(spark):
    from scrubline.operators.records import newest_per_author
    rows = spark.range(100).selectExpr("string(id % 3) as author_id", "timestamp_seconds(id) as ts", "id as offset", "0 as partition", "'t' as topic")
    assert newest_per_author(rows)._jdf.queryExecution().executedPlan().toString().count("WindowGroupLimit") == 2


def test_phrase_scores(spark, case):
    folder, m = case
    pairs = Counter(p for v in m.backfill().values() for p in zip(v[5].split(" "), v[5].split(" ")[1:]))
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    got = once(batch.phrase_scores(spark, folder).collect(), 2)
    assert {k: v[0] for k, v in got.items()} == pairs
    assert all(v[1] == pytest.approx(v[0] * pairs.total() / (first[a] * second[b])) for (a, b), v in got.items())


def test_copied_messages(spark, case):
    folder, m = case
    per = defaultdict(list)
    for v in m.backfill().values():
        per[v[5]].append((v[4], v[3]))
    want = {}
    for text, own in per.items():
        authors = {a for a, _ in own if a is not None}
        if len(authors) > 1:
            want[(text,)] = (len(authors), len(own), min(t for _, t in own), max(t for _, t in own))
    got = once(batch.copied_messages(spark, folder).collect())
    assert {k: (*v[:2], *(t.replace(tzinfo=None) for t in v[2:])) for k, v in got.items()} == want


def test_lexicon_tag_confusion(spark, case):
    folder, m = case
    pos = m.pos()
    want = Counter((r["tag"], m.tag(r["word"].lower(), pos)) for r in table(folder, "tagged_sentences"))
    assert {k: v[0] for k, v in once(batch.lexicon_tag_confusion(spark, folder).collect(), 2).items()} == want


def test_erase_author_messages(spark, case):
    folder, m = case
    for author in ("200000000001", "200000000002"):
        def theirs(value):
            return value is not None and value.strip() == author
        gone = {r["id"] for r in m.raw if theirs(r["author_id"]) or (r["key"] is not None and theirs(bytes(r["key"]).decode("utf-8", "replace")))}
        want = {s["id"] for s in m.store() if s["id"] not in gone and not theirs(s["author_id"])}
        got = batch.erase_author_messages(spark, folder, [author])
        assert {r["id"] for r in got.collect()} == want and got.columns == ["id", "author_id", "text", "written_at"]


REPAIRS = [  # made up: payload, author_id and text read from it, or None
    ('[{"Author_ID": 7, "TEXT": "Good report"}]', ("7", "Good report")), ('{"TEXT": "a", "author_id": null}', (None, "a")),
    ('{"tExt": "12", "AUTHOR_ID": "x", "author_id": "y"}', (None, "12")), ('{"TEXT": 12}', None), ('{"TEXT": "a", "text": "b"}', None),
    ('{"TEXT": "a", "TEXT": "b"}', None), ('[{"text": "a"}, {"text": "b"}]', None), ('[[{"text": "a"}]]', None), ("[]", None),
    ('{"TEXT": {"a": 1}}', None), ('{"TEXT": null}', None), ('{"Texts": "a"}', None), ("7", None), ("", None), (None, None),
    ('{"TEXT": "a"} {', None), ('{"TEXT": "a"}, {"TEXT": "b"}', None), ('[{"TEXT": "a"}] x', None),
    (' [ {"TEXT": "a", "o": {"k": 1, "k": 2}} ] ', (None, "a")), ('{"text": "plain", "author_id": {"a": [1]}}', ('{"a":[1]}', "plain"))]


def test_repaired_message(spark):
    rows = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(REPAIRS)], "i int, p string")
    got = {r["i"]: r["m"] and tuple(r["m"]) for r in rows.select("i", repaired_message("p").alias("m")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(REPAIRS)}


def test_replay_quarantined_messages(spark, case, scratch):
    folder, m = case
    want, stay = {}, set()
    for r in m.positions():
        if r["text"] is not None:
            continue
        try:
            value = json.loads(bytes(r["value"]).decode("utf-8", "replace"), object_pairs_hook=list) if r["value"] is not None else None
        except ValueError:
            value = None
        # Objects are lists of pairs (tuples) here, lists hold anything else.
        if isinstance(value, list) and len(value) == 1 and isinstance(value[0], list):
            value = value[0]
        members = value if isinstance(value, list) and all(isinstance(x, tuple) for x in value) else []
        texts = [v for k, v in members if k.lower() == "text"]
        authors = [v for k, v in members if k.lower() == "author_id"]
        if len(texts) == 1 and isinstance(texts[0], str):
            clean = M.clean_pass(texts[0], m.stop)
            if clean:
                want[(r["id"],)] = (None if len(authors) != 1 or authors[0] is None else str(authors[0]), clean)
        else:
            stay.add((r["topic"], r["partition"], r["offset"]))
    assert once(batch.replay_quarantined_messages(spark, folder, f"{scratch}/replayed").collect()) == want
    left = spark.read.parquet(f"{scratch}/replayed").where("outcome = 'quarantined'")
    assert {tuple(r) for r in left.select("topic", "partition", "offset").collect()} == stay


def runs_of(done):
    """Runs of equal flags along sorted (offset, flag) pairs."""
    runs = []
    for offset, flag in done:
        if runs and runs[-1][2] == flag:
            runs[-1][1], runs[-1][3] = offset + 1, runs[-1][3] + 1
        else:
            runs.append([offset, offset + 1, flag, 1])
    return runs


@pytest.mark.parametrize("block", [3, 1 << 20])
def test_offset_runs_do_not_depend_on_blocks(spark, block):
    rnd = random.Random(5)
    rows = {p: [(o, rnd.random() < share) for o in sorted(rnd.sample(range(200), 90))]
            for p, share in enumerate((0.5, 0.05, 0.95, 0, 1))}
    frame = spark.createDataFrame([("t", p, o, d) for p, own in rows.items() for o, d in own],
                                  "topic string, partition int, offset long, done boolean")
    got = records.offset_runs(frame, block).collect()
    assert sorted(tuple(r)[1:] for r in got) == sorted((p, *run) for p, own in rows.items() for run in runs_of(own))


def test_rebuild_offset_commits(spark, case, scratch):
    folder, m = case
    stored, per = {s["id"] for s in m.store()}, defaultdict(list)
    for r in m.positions():
        per[(r["topic"], r["partition"])].append((r["offset"], not r["clean"] or r["id"] in stored))
    want = {(*k, run[0]): tuple(run[1:]) for k, own in per.items() for run in runs_of(sorted(own))}
    got = batch.rebuild_offset_commits(spark, folder, f"{scratch}/log")
    assert got.columns == ["topic", "partition", "start_offset", "end_offset", "done", "records"]
    assert once(got.collect(), 3) == want
    commits = {(r["topic"], r["partition"]): r["offset"] for r in spark.read.parquet(f"{scratch}/log").collect()}
    assert commits == {k: next((o for o, d in sorted(own) if not d), max(own)[0] + 1) if not min(own)[1] else
                       runs_of(sorted(own))[0][1] for k, own in per.items()}


def one_slip(word):
    """All strings one slip away, with any letter that the made-up words use."""
    letters = "abcdefghijklmnopqrstuvwxyz'-\u00e9"
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
            | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters})


def test_suggest_corrections(spark):
    known = {"their": 90, "three": 50, "there": 40, "a": 5, "at": 5, "caf\u00e9": 1, "aab": 3, "aba": 3}
    words = ["thier", "thre", "tehir", "thxxr", "their", "b", "ta", "cafe", "aa", "thee", "ab", "x", "baa"]
    frame = corrections.suggest_corrections(spark.createDataFrame([(w, 1) for w in words], "word string, count long"),
                                            spark.createDataFrame(list(known.items()), "word string, weight long"))
    want = {w: min(((-known[k], k) for k in one_slip(w) & set(known)), default=(0, None))[1] for w in words if w not in known}
    assert {r["word"]: r["suggestion"] for r in frame.collect()} == want
    assert (want["thier"], want["thre"], want["tehir"], want["thxxr"]) == ("their", "three", "their", None)


def test_suggest_word_corrections(spark, case):
    folder, m = case
    known = Counter()
    for r in table(folder, "pos_lexicon"):
        if r["word"] is not None:
            known[r["word"].lower()] += r["freq"] or 0
    want = {(w,): (n, min(((-known[k], k) for k in one_slip(w) & set(known)), default=(0, None))[1])
            for w, n in m.word_count().items() if w not in known}
    got = batch.suggest_word_corrections(spark, folder)
    assert got.columns == ["word", "count", "suggestion"] and once(got.collect()) == want
