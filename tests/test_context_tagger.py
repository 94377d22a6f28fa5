"""The hidden Markov tagger: Viterbi equals brute force, tags follow
context, and the jobs cover every cleaned word.  Sentences and lexicon rows
are made up for the tests."""

import itertools
import os

import numpy as np
from conftest import DATA
from scrubline.operators import context_tagger as CT
from scrubline.plans import batch


def test_viterbi_equals_brute_force():
    rng = np.random.default_rng(7)
    tags = ["A", "B", "C"]
    words = ["x", "y", "z", "w"]
    for _ in range(20):
        hmm = CT.HiddenMarkovTagger(tags, np.log(rng.dirichlet(np.ones(3))), np.log(rng.dirichlet(np.ones(3), 3)),
                                    {w: np.log(rng.dirichlet(np.ones(3))) for w in words[:3]},
                                    np.log(rng.dirichlet(np.ones(3))))
        sent = list(rng.choice(words, size=4))
        emit = [hmm.log_emit.get(w, hmm.log_unknown) for w in sent]
        best = max(itertools.product(range(3), repeat=4),
                   key=lambda p: hmm.log_start[p[0]] + emit[0][p[0]] +
                   sum(hmm.log_trans[p[i - 1], p[i]] + emit[i][p[i]] for i in range(1, 4)))
        assert hmm.decode(sent) == [tags[k] for k in best]
    assert hmm.decode([]) == []


def test_messages_decoded_together_get_the_tags_they_get_alone():
    rng = np.random.default_rng(8)
    log_emit = {w: np.log(rng.dirichlet(np.ones(3))) for w in "xyz"}
    model = (["A", "B", "C"], np.log(rng.dirichlet(np.ones(3))), np.log(rng.dirichlet(np.ones(3), 3)), log_emit, np.zeros(3))
    messages = [list(rng.choice([*"xyzw"], size=n)) for n in (3, 0, 200, 1, 7, 7, 2, 40)]
    alone = [CT.viterbi_decoder(*model)([m])[0] for m in messages]
    assert CT.viterbi_decoder(*model)(messages) == CT.viterbi_decoder(*model, chunk=2, slots=9)(messages) == alone


def test_decoding_keeps_scores_only():
    """Looking for the best previous tag of every tag took most of the time."""
    class Counted(np.ndarray):
        searched = 0

        def argmax(self, *args, **kwargs):
            Counted.searched += self.size
            return np.asarray(self).argmax(*args, **kwargs)
    tags = [*"ABCDEFGH"]
    rng = np.random.default_rng(9)
    decode = CT.viterbi_decoder(tags, np.log(rng.dirichlet(np.ones(8))).view(Counted), np.log(rng.dirichlet(np.ones(8), 8)).view(Counted),
                                {"x": np.zeros(8)}, np.zeros(8))
    messages = [["x"] * 10] * 50
    assert len(decode(messages)) == 50
    assert Counted.searched <= 50 * 10 * len(tags)


def test_lemmas_in_context_need_no_regrouping(spark):
    tagger = CT.HiddenMarkovTagger(["NN", "VB"], np.log([0.9, 0.1]), np.log([[0.2, 0.8], [0.9, 0.1]]), {}, np.zeros(2))
    lemmas = spark.createDataFrame([("saw", "v", "see"), ("saw", "n", "saw"), ("dogs", "n", "dog"), ("dogs", "v", "dogged"),
                                    (None, "n", "x"), ("cat", "r", "y")], "word string, pos string, lemma string")
    texts = spark.createDataFrame([(1, "dogs saw dogs"), (2, "cat"), (3, "saw saw")], "id int, text string")
    carried = CT.lemmatize_in_context(texts, tagger, lemmas, ["id"])
    joined = CT.lemmatize_in_context(texts, tagger, lemmas, ["id"], most_lemmas=1)
    want = {1: "dog see dog", 2: "cat", 3: "saw see"}
    assert dict(carried.collect()) == dict(joined.collect()) == want
    assert "Exchange" not in carried._jdf.queryExecution().executedPlan().toString()


def test_only_texts_and_tags_pass_through_python(spark):
    plan = batch.tag_with_context_model(spark, os.path.join(DATA, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "MapInPandas" not in plan


def test_tags_follow_context(spark):
    lex = spark.createDataFrame(
        [("to", "TO", 50), ("the", "DT", 60), ("book", "NN", 5), ("book", "VB", 5), ("want", "VBP", 9),
         ("read", "VB", 8), ("read", "VBD", 2), ("table", "NN", 6), ("i", "PRP", 20)],
        "word string, tag string, freq bigint")
    sentences = ["i want to read the table", "i want to read the book", "to read the table",
                 "i want the table", "to read"] * 5
    tags = {"i": "PRP", "want": "VBP", "to": "TO", "read": "VB", "the": "DT", "table": "NN", "book": "NN"}
    gold = spark.createDataFrame([(i, p, w, tags[w]) for i, s in enumerate(sentences) for p, w in enumerate(s.split())],
                                 "sentence_id bigint, position int, word string, tag string")
    df = spark.createDataFrame([(str(i), s) for i, s in enumerate(sentences)], "id string, text string")
    hmm = CT.train_tagger(lex, gold)
    assert hmm.decode("i want to book the table".split()) == ["PRP", "VBP", "TO", "VB", "DT", "NN"]
    assert hmm.decode("i read the book".split())[-1] == "NN"
    assert hmm.decode("zorp".split()) == ["NN"]
    out = CT.tag_in_context(df, hmm, ["id"]).collect()
    assert len(out) == sum(len(s.split()) for s in sentences)


def test_unknown_words_follow_their_endings_and_the_lexicon_stays_known(spark):
    lex = spark.createDataFrame([("Quickly", "RB", 9), ("slowly", "RB", 4), ("oddly", "RB", 1), ("table", "NN", 6)],
                                "word string, tag string, freq bigint")
    gold = spark.createDataFrame([(1, 0, "Cats", "NNS"), (1, 1, "run", "VBP"), (2, 0, "dogs", "NNS"), (2, 1, "run", "VBP")],
                                 "sentence_id bigint, position int, word string, tag string")
    hmm = CT.train_tagger(lex, gold)
    assert hmm.decode(["dogs", "run", "quickly"]) == ["NNS", "VBP", "RB"]
    assert hmm.decode(["birds", "run", "warmly"]) == ["NNS", "VBP", "RB"]
    empty = CT.train_tagger(lex.limit(0), gold.limit(0))
    assert empty.decode(["any", "word"]) == ["NN", "NN"]


def test_context_beats_the_lexicon_on_held_out_sentences(spark):
    """About one tag in a hundred is a slip, so 99 % would be perfect."""
    tables = os.path.join(DATA, "sf0.01")
    sentences = spark.read.parquet(f"{tables}/tagged_sentences.parquet")
    hmm = CT.train_tagger(spark.read.parquet(f"{tables}/pos_lexicon.parquet"), sentences.where("split = 'train'"))
    held_out = sentences.where("split = 'test'")
    usual = {r["word"]: r["tag"] for r in batch.resolve_pos_lexicon(spark, tables).collect()}
    rows = held_out.orderBy("sentence_id", "position").collect()
    own = [list(g) for _, g in itertools.groupby(rows, key=lambda r: r["sentence_id"])]
    found = [t for tags in hmm.decoder()([[r["word"] for r in s] for s in own]) for t in tags]
    right = sum(t == r["tag"] for t, r in zip(found, rows)) / len(rows)
    by_word = sum(usual.get(r["word"], usual.get(r["word"].lower(), "NN")) == r["tag"] for r in rows) / len(rows)
    assert right > 0.96 and right > by_word + 0.04


def test_jobs_cover_every_word(spark):
    sf = os.path.join(DATA, "sf0.01")
    backfill = {r["id"]: r["text"] for r in batch.backfill_rows(spark, sf).collect()}
    tagged = batch.tag_with_context_model(spark, sf).collect()
    assert {(r["id"], r["position"]) for r in tagged} == \
        {(i, p) for i, t in backfill.items() for p in range(len(t.split(" ")))}
    assert all(backfill[r["id"]].split(" ")[r["position"]] == r["word"] for r in tagged)
    lem = {r["id"]: r["text"] for r in batch.lemmatize_in_context(spark, sf).collect()}
    assert set(lem) == set(backfill)
    assert all(len(lem[i].split(" ")) == len(t.split(" ")) for i, t in backfill.items())
