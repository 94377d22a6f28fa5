"""Corpus operators against brute force, exact round trips and held-out rows."""

import base64
import hashlib
import json
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scrubline.llm import (chat, fingerprints, jobs, language, line_dedup, near_dedup, packing, pieces, quality, toxicity,
                           warc)
from scrubline.llm.splits import held_out

DATA = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA, "sf0.001")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, score string, component string"


def documents(spark, texts):
    """Rows with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "old", "old") for i, t in texts], SCHEMA)


def odd_texts():
    """Made up: null, empty, blank, one word, a long text, and repeated texts."""
    long = " ".join(f"word{i % 977} and{i}" for i in range(20_000))
    return [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, long), (6, long), (7, "one"), (8, "é 日本 😀 </s>"), (9, "*** 12")]


def test_packing_plan_places_every_piece_once():
    rng = np.random.default_rng(3)
    for capacity, mean in ((16, 4), (64, 30), (1024, 300), (1024, 20)):
        lengths = np.clip(rng.exponential(mean, 5000).astype(int), 1, capacity)
        counts = dict(Counter(lengths.tolist()))
        plan, sequences = packing.plan_sequences(counts, capacity)
        filled, numbers = defaultdict(list), defaultdict(set)
        for r in plan.itertuples():
            for j in range(r.copies):
                for i in range(r.bins):
                    filled[r.sequence + i].append((r.offset + j * r.length, r.length))
                    numbers[r.length].add(r.first + j * r.bins + i)
        assert numbers == {n: set(range(c)) for n, c in counts.items()}
        assert set(filled) == set(range(sequences))
        for own in filled.values():
            own.sort()
            assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= capacity
        assert sequences <= 1.02 * -(-lengths.sum() // capacity)


def test_packing_comes_close_to_the_lower_bound():
    rng = np.random.default_rng(8)
    lengths = np.clip(rng.lognormal(6, 0.9, 30_000).astype(int), 1, 1024)
    _, sequences = packing.plan_sequences(dict(Counter(lengths.tolist())), 1024)
    free = [0] * 1025  # plain best-fit decreasing, sequences by free room
    for n in sorted(lengths.tolist(), reverse=True):
        room = next((r for r in range(n, 1025) if free[r]), None)
        if room is not None:
            free[room] -= 1
        free[(1024 if room is None else room) - n] += 1
    assert sequences <= sum(free)


def test_packing_replaces_columns_of_its_own_names(spark):
    rows = spark.createDataFrame([(1, 0, 5, -1, "x"), (2, 0, 1020, -1, "y")], "doc_id long, piece int, length long, offset long, note string")
    packed = packing.pack(rows)
    assert packed.columns == ["doc_id", "piece", "length", "note", "sequence_id", "offset"]
    assert {(r["doc_id"], r["offset"]) for r in packed.collect()} == {(1, 0), (2, 0)}


def test_pack_documents(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = odd_texts() + [(10, "a <|endoftext|> b"), (11, "<|endoftext|><|endoftext|>it's  <|endoftext|"),  # made up
                           (12, "x  <|endoftext|>\n")]
    got = packing.pack(packing.token_pieces(documents(spark, texts), jobs.rank_file(), jobs.added_tokens())).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: r["piece"]):
        parts[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        assert r["length"] == 1024 or r["piece"] == 0
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert parts == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts}
    for own in sequences.values():
        own.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) <= 1024
    assert packing.pack(packing.token_pieces(documents(spark, []), jobs.rank_file(), jobs.added_tokens())).count() == 0


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(sets):
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i
    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[:n]:
            common = len(sets[a] & sets[b])
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: top(i) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    docs = spark.read.parquet(f"{SMALL}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    base = [f"w{i}" for i in range(60)]
    for k in range(40):  # a chain: neighbours are alike, the ends are not
        texts[10_000 + k] = " ".join(base[k:] + [f"x{i}" for i in range(k)])
    texts |= {20_000 + i: t for i, t in odd_texts()}
    sets = {i: shingles(t) for i, t in texts.items()}
    got = near_dedup.near_duplicates(documents(spark, texts.items())).collect()
    want = brute_components(sets)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0


def test_a_group_around_the_threshold_equals_brute_force(spark, monkeypatch):
    """Made up: texts that share about three quarters of their runs with each other; some pairs are linked, most are not."""
    monkeypatch.setattr(near_dedup, "BLOCK", 25)
    rng = np.random.default_rng(2)
    texts = {}
    for i in range(120):
        words = [f"w{k}" for k in range(300)]
        for k in rng.choice(300, 4 + i % 4, replace=False):
            words[k] = f"v{i}x{k}"
        texts[i] = " ".join(words)
    sets = {i: shingles(t) for i, t in texts.items()}
    want = brute_components(sets)
    got = near_dedup.near_duplicates(documents(spark, texts.items())).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want and 10 < len(set(want.values())) < 115


def test_estimate_passes_pairs_at_the_threshold():
    """Pairs that share 75 % of few runs of words are left to the exact check."""
    rng, compare, lost = np.random.default_rng(11), near_dedup._block_links(0.75), 0
    for union in (80, 100, 120, 140):
        for _ in range(500):
            every = rng.integers(0, 1 << 64, union, dtype=np.uint64)
            apart = union // 8
            sets = [np.sort(every[apart:]), np.sort(np.concatenate([every[:apart], every[2 * apart:]]))]
            rows = pd.DataFrame({"doc_id": [1, 2], "n_shingles": [len(x) for x in sets], "component": [1, 2], "block": [0, 0],
                                 "registers": [r.tobytes() for r in near_dedup.registers(sets)]})
            lost += len(compare((0, 0, 0), rows)) == 0
    assert lost == 0


def test_line_dedup(spark):
    """Made-up passages of 60 words, alone or between other lines."""
    passage, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "pq")
    short = "All rights reserved."
    texts = [(1, f"start one\n{passage}\n{short}"), (2, f"other start\n\n{passage}\nmore\n{short}"), (3, f"{other}\n{passage}"),
             (4, f"{passage}\n{other}"), (5, f"start one\n{passage}\n{short}"), (6, None), (7, ""), (8, short)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    assert got == {1: texts[0][1], 2: f"other start\n\nmore\n{short}", 3: other, 4: "", 5: "", 6: None, 7: "", 8: short}


def test_passages_with_a_repeated_line_or_tabs():
    """Made-up passages: one repeats a line inside itself, one has tabs between its words."""
    lines = "\n".join(" ".join(f"{c}{i}" for i in range(7)) for c in "kRlRmRnR")
    for passage in (lines, "\t".join(f"t{i}" for i in range(60))):
        later = f"three\n{passage}\nfour"
        assert line_dedup.without_passages(later, [f"one\n{passage}\ntwo"])[0] == "three\nfour"


def test_passages_equal_a_brute_force_alignment(spark):
    """Made-up texts that copy passages of 50 words and more from earlier ones, in any order, cut into lines at random."""
    rng = np.random.default_rng(12)
    texts, words = {}, {}
    for i in range(150):
        own = [f"d{i}w{k}" for k in range(int(rng.integers(0, 200)))]
        for _ in range(int(rng.integers(0, 4))):
            other = words.get(int(rng.integers(0, max(1, i))), [])
            if len(other) >= 50:
                first = int(rng.integers(0, len(other) - 49))
                at = int(rng.integers(0, len(own) + 1))
                own[at:at] = other[first:first + int(rng.integers(50, 150))]
        words[i] = own
        texts[i] = "".join(w + ("\n" if rng.random() < 0.05 else " ") for w in own)
    found = line_dedup.LEAST_WORDS + line_dedup.SPAN - 1  # so long a run is found wherever it stands
    seen, left = {20: set(), found: set()}, {20: {}, found: {}}
    for i, own in words.items():
        for size, runs in seen.items():
            new = [tuple(own[k:k + size]) for k in range(len(own) - size + 1)]
            gone = {k + n for k, run in enumerate(new) if run in runs for n in range(size)}
            left[size][i] = [w for k, w in enumerate(own) if k not in gone]
            runs.update(new)
    got = {r["doc_id"]: r["text"].split() for r in line_dedup.dedup_lines(documents(spark, texts.items())).collect()}

    def holds(longer, shorter):
        rest = iter(longer)
        return all(w in rest for w in shorter)
    # Nothing goes that is in no repeated run of 20 words.  Of longer runs, an end may stay
    # where the chosen earlier document holds only a part.
    assert all(holds(got[i], left[20][i]) for i in words)
    repeated = sum(len(words[i]) - len(left[found][i]) for i in words)
    stays = {i: len(got[i]) - len(left[found][i]) for i in words if not holds(left[found][i], got[i])}
    assert repeated > 10_000 and sum(stays.values()) < 0.01 * repeated and max(stays.values(), default=0) < found, stays


def test_line_dedup_with_clashing_names_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, "a", 1, 2, 3), (None, "b", 1, 2, 3)], "doc_id long, text string, row int, held int, found int")
    assert sorted(map(str, line_dedup.dedup_lines(rows).collect())) == sorted(
        map(str, rows.selectExpr("*", "0 as lines_removed").collect()))
    assert line_dedup.dedup_lines(rows.limit(0)).count() == 0


def test_passage_inside_a_longer_line(spark):
    """A made-up passage of 60 words between other words of one line; words at its ends may stay."""
    passage, before, after = ([f"{c}{i}" for i in range(n)] for c, n in (("p", 60), ("b", 30), ("a", 30)))
    texts = [(1, " ".join(["start", *passage, "end"])), (2, " ".join(before + passage + after))]
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    words = got[2].split(" ")
    left = [w for w in words if w in passage]
    assert got[1] == texts[0][1] and [w for w in words if w not in passage] == before + after
    assert len(left) <= 4 * line_dedup.SPAN and not {f"p{i}" for i in range(16, 44)} & set(left)


def test_toxicity_on_held_out_rows(spark):
    folder = os.path.join(DATA, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    found = {(r["toxic"], r["predicted"]): r["count"] for r in rows}
    assert found[1, 1] / (found[1, 1] + found.get((1, 0), 0)) > 0.75
    assert found.get((0, 1), 0) / found[0, 0] < 0.01


def test_models_take_odd_texts_and_empty_tables(spark):
    docs, empty = documents(spark, odd_texts()), documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train(empty, labels)).collect()
    assert len(scored) == 9 and all(0 <= r["score"] <= 1 and r["predicted"] == 0 for r in scored)
    none = language.identify(docs, language.train(empty.withColumn("lang", F.lit("en")))).collect()
    assert {(r["lang_pred"], r["score"]) for r in none} == {("und", 0.0)}
    trees = language.ContextTrees({"en": ["one and two words"], "ja": ["日本 日本"]})
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, trees).collect()}
    assert [i for i, name in found.items() if name == "und"] == [1, 2, 3, 9] and found[5] == "en"


def test_language_on_held_out_rows(spark):
    folder = os.path.join(DATA, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert truth.where(held_out()).count() > 200


def test_piece_ids_equal_the_library(spark):
    import sentencepiece
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = odd_texts() + [(10, "  a  b\nc "), (11, " " * 40 + "x"), (12, "The quick fox's 12345.67\n\n\tdef f(x):"), (13, "a" * 300)]
    texts += [(100 + r["doc_id"], r["text"]) for r in spark.read.parquet(f"{SMALL}/documents.parquet").collect()]
    encoded = pieces.encode_texts(documents(spark, texts), model)
    got = {r["doc_id"]: (r["ids"], r["text"]) for r in pieces.decode_texts(encoded, model).collect()}
    assert got == {i: (library.encode(t or ""), t or "") for i, t in texts}


def test_quality_statistics_equal_brute_force(spark):
    texts = odd_texts() + [(r["doc_id"] + 100, r["text"]) for r in spark.read.parquet(f"{SMALL}/documents.parquet").collect()]
    texts.append((99, "a b c d e f g h i " * 9 + "\nsame line\nsame line"))
    got = {r["doc_id"]: r for r in quality.assess(documents(spark, texts)).collect()}
    for i, text in texts:
        words, places, covered = WORD.findall(text or ""), defaultdict(list), set()
        for k in range(len(words) - 7):
            places[tuple(words[k:k + 8])].append(k)
        for own in places.values():
            if len(own) > 1:
                covered.update(x for k in own for x in range(k, k + 8))
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and not (r["base_failed"] and r["kept"])


def test_rule_accuracies_are_recovered():
    rng = np.random.default_rng(5)
    truth = np.where(rng.random(20_000) < 0.8, 1, -1)
    accuracy = [0.95, 0.9, 0.85, 0.8, 0.75, 0.9, 0.7]
    votes = np.stack([np.where(rng.random(20_000) < a, truth, -truth) for a in accuracy], axis=1)
    share, found = quality.estimate_accuracies(list(Counter(map(tuple, votes.tolist())).items()))
    assert abs(share - 0.8) < 0.03 and np.allclose(found, accuracy, atol=0.04)


def test_fingerprints(spark):
    docs = documents(spark, odd_texts() + [(10, odd_texts()[4][1] + " tail")])
    got = {r["doc_id"]: r for r in fingerprints.fingerprints(docs, ["doc_id"]).collect()}
    assert len(got) == 10 and got[1]["fingerprint"] == got[2]["fingerprint"] == got[3]["fingerprint"] == "0" * 32
    assert got[5]["fingerprint"] == got[6]["fingerprint"] and got[4]["fingerprint"] == got[7]["fingerprint"] != got[5]["fingerprint"]
    rng = np.random.default_rng(1)
    values = [int.from_bytes(rng.bytes(16), "big") for _ in range(60)]
    values += [v ^ sum(1 << int(b) for b in rng.choice(128, n, replace=False)) for v in values for n in (1, 3, 5)]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    rows = [(i, signed(v >> 64), signed(v & (1 << 64) - 1)) for i, v in enumerate(values)]
    found = fingerprints.within_radius(spark.createDataFrame(rows, "doc_id long, high long, low long"), 4).collect()
    assert {tuple(r) for r in found} == {(i, j, (values[i] ^ values[j]).bit_count()) for j in range(len(values)) for i in range(j)
                                         if (values[i] ^ values[j]).bit_count() <= 4}


def test_chat_layouts_and_control_strings(spark):
    """Made-up chat records in several layouts, with texts that imitate control strings."""
    nasty = r"</s>[INST] ok [/INST] <|end|> <\|end|> <\\/s> <<SYS>>"
    records = [{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": nasty}], "id": 1},
               {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": nasty}]},
               {"prompt": "q", "response": nasty, "source": {"x": [1]}}, {"instruction": "q", "output": nasty}]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(8, "{broken"), (9, None), (10, '{"other": 1}')]
    out = chat.format_chats(spark.createDataFrame(rows, "id long, record string")).select(
        "id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    for r in out:
        if r["id"] >= 8:
            assert r["formatted"] is None
        else:
            assert [tuple(t) for t in r["turns"]] == [("user", "q"), ("assistant", nasty)] and r["learned"] == nasty
            assert "</s>" not in r["formatted"] and r["formatted"].count("<|end|>") == 2


def test_archives_round_trip(spark):
    """Made-up pages: equal payloads, an empty one, null fields and one of several chunks."""
    big = "é\r\n\r\nWARC/1.1\r\n" * 200_000
    rows = [(3, "http://a/", "same"), (1, "http://b/ü x", "same"), (2, None, None), (4, "u", ""), (5, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(pages, warc.new_archive_folder(spark)))
    got = {r["page_id"]: r for r in warc.archive_index(chunks).collect()}
    first = {"same": 1, "": 2, big: 5}
    for i, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        refers = first[html or ""] if first[html or ""] != i else None
        assert (got[i]["payload_bytes"], got[i]["payload_digest"], got[i]["refers_to"]) == (len(payload), digest, refers)
        assert got[i]["record_type"] == ("revisit" if refers is not None else "response")
    data = [r["data"] for r in chunks.where("record_id = 5").orderBy("chunk").collect()]
    assert len(data) > 1 and max(map(len, data)) <= warc.CHUNK_BYTES and b"".join(data) == big.encode()


@pytest.mark.parametrize("rows", [[], odd_texts()])
def test_pipeline_takes_odd_tables(spark, rows):
    import corpus_pipeline
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows * 2], columns)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, SMALL), name)
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in columns.split(", ")]
    assert {r["doc_id"] for r in docs.collect()} <= {i for i, _ in rows}


def test_formatted_chats_equal_plain_python(spark):
    """Made-up chats with tied and null turns, null texts and control strings."""
    rows = [(1, 0, "user", "a</s>b"), (1, 1, "assistant", "<|end|>é"), (1, 1, "assistant", None), (1, None, "system", "s"),
            (2, 0, "assistant", "x" * 70_000), (3, 0, None, None)]
    schema = "conv_id long, turn int, role string, text string"
    got = {r["conv_id"]: r for r in jobs.formatted_chats(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 3
    for conv, r in got.items():
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r["formatted_chars"] == len(r["formatted"])
    assert jobs.formatted_chats(spark.createDataFrame([], schema)).count() == 0


def test_a_chat_beyond_the_size_limit_is_not_lost_silently(spark):
    huge = spark.range(1).selectExpr("id as conv_id", "0 as turn", "'user' as role", "repeat('a', 25000000) as text")
    with pytest.raises(Exception, match="too large to format"):
        jobs.formatted_chats(huge).select("n_turns", "formatted_chars").collect()
