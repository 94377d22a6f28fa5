"""Token files, spelling variants and phrases against brute force and exact round trips.

All texts here are made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from scrubline.llm import phrases, spelling, token_files
from scrubline.runtime import new_work_dir

SCHEMA = "doc_id long, text string, lang string, word string, n string, ids binary"


def documents(spark, rows):
    """(doc_id, text, lang) rows with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, g, "old", "old", b"old") for i, t, g in rows], SCHEMA)


def test_coder_gives_back_all_ids():
    rng = np.random.default_rng(5)
    for most in (1, 2, 300, 50_000):
        ids = np.minimum(rng.zipf(1.3, 100_000), most)
        known, counts = np.unique(ids, return_counts=True)
        frequencies = token_files.scaled_frequencies(counts)
        assert frequencies.min() >= 1 and frequencies.sum() == 1 << token_files.SCALE_BITS
        coder = token_files.Coder(known, frequencies)
        for size in (1, 2, 127, 1000, 99_999):
            states, words = coder.encode(ids[:size])
            assert (coder.decode(states, words, size) == ids[:size]).all()
        share = counts / counts.sum()
        assert 8 * words.nbytes <= 1.01 * 99_999 * -(share * np.log2(share)).sum() + 32 * len(states)
    rare = token_files.scaled_frequencies(np.array([10**12] + [1] * 400_000))
    assert rare.min() == 1 and rare.sum() == 1 << token_files.SCALE_BITS


def test_token_files_round_trip(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1000)
    rng = np.random.default_rng(6)
    sizes = [1, 999, 1000, 1001, 2000, 5000, *rng.integers(1, 400, 60).tolist()]
    ids = {i * 7 - 50: rng.integers(0, 50_000, n).astype("<u4").tobytes() for i, n in enumerate(rng.permutation(sizes))}
    rows = [*ids.items(), (None, b"\1\0\0\0"), (900, None), (901, b""), (13, ids[13])]
    folder = new_work_dir(spark, "token-files")
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, ids binary").repartition(5), folder)
    got = sorted(map(tuple, token_files.read_tokens(spark, folder).collect()), key=lambda r: r[1])
    want, start = [], 0
    for doc_id, own in [(None, b"\1\0\0\0"), *sorted([*ids.items(), (13, ids[13])], key=lambda r: r[0])]:
        want.append((doc_id, start, own))
        start += len(own) // 4
    assert [(i, s, bytes(x)) for i, s, x in got] == want
    low, high = want[20][1], want[40][1]
    some = token_files.read_tokens(spark, folder, low, high).collect()
    assert sorted((r["start"], bytes(r["ids"])) for r in some) == [(s, x) for _, s, x in want[20:40]]


def test_token_files_of_an_empty_table_and_damaged_blocks(spark):
    folder = new_work_dir(spark, "token-files")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, ids binary"), folder)
    assert token_files.read_tokens(spark, folder).count() == 0
    coder = token_files.Coder(np.array([3, 4]), token_files.scaled_frequencies(np.array([5, 5])))
    part = spark.createDataFrame([(7, 0, 0, bytes([3, 4, 4] + 9 * [0]))], "doc_id long, part int, first long, planes binary").toArrow()
    block = next(token_files._encoder(coder)(iter(part.to_batches())))
    assert next(token_files._decoder(coder)(iter([block]))).column("ids")[0].as_py() == np.array([3, 4, 4], "<u4").tobytes()
    damaged = block.set_column(block.schema.get_field_index("checksum"), "checksum", [[1]])
    with pytest.raises(ValueError, match="damaged block"):
        next(token_files._decoder(coder)(iter([damaged])))


def near(word, words):
    letters = sorted({c for w in words for c in w})
    halves = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {a + b[1:] for a, b in halves if b} | {a + c + b[k:] for a, b in halves for c in letters for k in (0, 1)}
    return {w for w in edits if w in words and w != word}


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(4)
    words = Counter({"".join(rng.choice("abcéß") for _ in range(rng.randint(5, 7))): rng.randint(1, 40) for _ in range(900)})
    words.update({"aaaaa": 9, "aaaaaa": 9, "aaaab": 9, "résumé": 30, "resumé": 5, "x" * 500: 3, "x" * 501: 9, "12345": 8, "1234ф": 3})
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [(None,), ("",), ("abc",)] * 5
    got = {r["word"]: tuple(r) for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    known = {w: n for w, n in words.items() if n >= 3}
    forms, around = {}, {w: near(w, known) for w in known}
    for w, own in around.items():
        best = min(own, key=lambda x: (-known[x], x), default=None)
        forms[w] = best if best and known[best] >= 2 * known[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w
    assert got == {w: (w, forms[w], root(w), n, len(around[w]), known.get(forms[w])) for w, n in known.items()}
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    rows = [(1, "Été ÉTÉ don't x2y", "a"), (2, None, None), (3, "", "b"), (4, "日本 ÷×", "b")]
    got = sorted((r["doc_id"], r["word"]) for r in spelling.letter_runs(documents(spark, rows)).collect())
    assert got == [(1, "don"), (1, "t"), (1, "x"), (1, "y"), (1, "ÉtÉ"), (1, "Été"), (4, "÷×")]


def brute_collocations(rows, least, most):
    total, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall("[^ \t]+", piece))
            total[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(words[i:i + k] for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if a >= least}
        inside = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if a >= own[p[i:i + k]]}
        found = []
        for p, a in often.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, x, y, total[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:most])]
    return sorted(out)


@pytest.mark.parametrize(("common", "numbered"), [(10**9, 10**6), (300, 10**6), (300, 12), (1, 10**6)])
def test_collocations_equal_brute_force(spark, monkeypatch, common, numbered):
    """Also with very common words, and with more frequent words than have numbers."""
    monkeypatch.setattr(phrases, "COMMON", common)
    monkeypatch.setattr(phrases, "NUMBERED", numbered)
    monkeypatch.setattr(phrases, "GROUP", 2000)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(30)] + ["Été", "THE", "日本", "a" * 5000]
    shares = [1 / (i + 1) for i in range(len(words))]
    rows = []
    for i in range(300):
        text = "".join(w + rng.choice([" ", " ", " ", "\t", " ", "  ", ". ", "\n", ","]) for w in rng.choices(words, shares, k=60))
        rows.append((i, text + rng.choice(["", " one very usual passage here", "na na na na na na na na"]), rng.choice(["en", "fr", None])))
    rows += [(1000, None, "en"), (1001, "", "xx"), (1002, "one", None), (5, "w1 w2", "en")]
    got = sorted(map(tuple, phrases.collocations(documents(spark, rows), least=8, most=60).collect()))
    assert got == brute_collocations([(lang, text) for _, text, lang in rows], 8, 60)


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(documents(spark, [])).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, left, right = 3 * 10**12, 7 * 10**13, 5 * 10**12, 4 * 10**12 + 1
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert row.select(phrases.score()).first()[0] == 1000 * a * n // (left * right)


def test_token_archive_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer
    from scrubline.llm import jobs, packing
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {5: "b c", -2: None, 9: "", 7: "é <|endoftext|> 日本", 8: "word " * 3000}
    folder = new_work_dir(spark, "token-files")
    token_files.write_tokens(documents(spark, [(i, t, "en") for i, t in texts.items()]).drop("ids"), folder,
                             packing.piece_encoder(jobs.rank_file(), jobs.added_tokens(), capacity=1 << 40))
    got = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got] == [
        (i, [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]) for i in sorted(texts)]
