"""Property tests over generated texts (made up by hypothesis): the fused
cleaner equals the composed one, its output is plain words, stop-word
removal and ASCII stripping are idempotent, and word counts add up."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import textmodel as M
from scrubline.functions import text as T
from scrubline.operators import counting

STOP = sorted(M.load_stop(["the", "is", "a", "not", "and", "can", "do", "i", "that", "what", "of"]))
PIECES = ["thats", "ive", "im", "ya", "cant", "dont", "wont", "id", "wtf", "wth", "r", "u", "k", "sux", "nooo",
          "coool", "start", "rt", "cart", "the", "is", "a", "@bob", "bob@example.com", "https://a.example/x",
          "http://www.b.example/p/q/", "#tag", "don't", "café", "é", "12", "b2b", "٣", "x́",
          "\N{GRINNING FACE}", "!", ",", ".", "-", "_", "WTF", "K", "İ", "Σ"]
SEPS = [" ", "  ", "\t", "\n", "\xa0", " ", "​", "\x1c", "\r\n", ""]
texts = st.lists(st.tuples(st.sampled_from(PIECES), st.sampled_from(SEPS)), max_size=12).map(
    lambda parts: "".join(p + s for p, s in parts))


def evaluate(spark, values, *cols):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    return df.select(*[c(F.col("text")).alias(f"c{i}") for i, c in enumerate(cols)]).collect()


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=50, max_size=80))
def test_fused_equals_composed(spark, values):
    got = evaluate(spark, values, lambda c: T.clean_pass(c, STOP), lambda c: T.clean_message_text(c, STOP),
                   lambda c: T.remove_stop_words(T.remove_stop_words(c, STOP), STOP),
                   lambda c: T.remove_stop_words(c, STOP), T.strip_non_ascii,
                   lambda c: T.strip_non_ascii(T.strip_non_ascii(c)))
    for v, r in zip(values, got):
        want = M.clean_pass(v, set(STOP))
        assert r["c0"] == want and r["c1"] == want
        assert want == "" or all(w.isascii() and w.isalpha() and w.islower() for w in want.split(" "))
        assert r["c2"] == r["c3"] == M.remove_stop(v, set(STOP))
        assert r["c4"] == r["c5"] == M.strip_non_ascii(v)


@settings(max_examples=3, deadline=None)
@given(st.lists(texts, min_size=20, max_size=40))
def test_counts_sum_to_tokens(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    words = counting.tokenize_words(df)
    total = counting.count_words(words).agg(F.sum("count")).first()[0] or 0
    assert total == words.count()


@settings(max_examples=3, deadline=None)
@given(st.lists(texts, min_size=50, max_size=80))
def test_single_cleaners_match_model(spark, values):
    got = evaluate(spark, values, T.remove_noise, T.expand_abbreviations, T.keep_plain_words,
                   T.lowercase, T.remove_urls, T.remove_mentions, T.remove_punctuation, T.remove_digits,
                   T.is_blank, lambda c: T.filter_stop_word_tokens(c, STOP))
    lower_stop = {w.lower() for w in STOP}
    for v, r in zip(values, got):
        assert r["c0"] == M.remove_noise(v)
        assert r["c1"] == M.expand(v)
        assert r["c2"] == M.keep_plain(v)
        assert r["c3"] == v.lower()
        assert r["c4"] == M.URL.sub("", v)
        assert r["c5"] == M.MENTION.sub("", v)
        assert r["c6"] == "".join(ch for ch in v if ch not in M.PUNCT)
        assert r["c7"] == M.DIGIT.sub("", v)
        assert r["c8"] == M.blank(v)
        assert r["c9"] == [t for t in v.split() if t.lower() not in lower_stop]
