"""Inputs that once broke or slowed the cleaners; all made up for the tests."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scrubline.functions import messages as M
from scrubline.functions import patterns as P
from scrubline.functions import text as T
from scrubline.operators.store import clean_to_fixed_point


def one(spark, value, fn):
    return spark.createDataFrame([(value,)], "x string").select(fn(F.col("x")).alias("y")).first()[0]


def test_link_with_very_many_segments(spark):
    link = "see https://example.com" + "/ab" * 25_000 + "/ now"
    assert one(spark, link, T.remove_urls) == "see  now"


@settings(max_examples=200, deadline=None)
@given(st.text("ht ps:/.w_a1-?", max_size=40))
def test_possessive_path_deletes_the_same_links(tail):
    plain = P.URL_PATTERN.replace("++)*+", "+)*").replace(P.WORD_CLASS, r"\w")
    possessive = P.URL_PATTERN.replace(P.WORD_CLASS, r"\w")
    text = "https://www.a.b/" + tail
    assert re.sub(plain, "", text) == re.sub(possessive, "", text)


def test_letters_outside_the_basic_plane_are_word_characters(spark):
    assert one(spark, "\U0001d41ar", T.expand_abbreviations) == "\U0001d41ar"
    assert one(spark, "\U0001f600 r", T.expand_abbreviations) == "\U0001f600 are"


def test_many_inner_blanks_trim_fast(spark):
    text = "a" + " " * 50_000 + "b"
    one(spark, "a b", T.strip_whitespace)
    started = time.perf_counter()
    assert one(spark, f" \u3000{text}\n", T.strip_whitespace) == text
    assert time.perf_counter() - started < 5


@pytest.mark.parametrize("tail", ["]", "] junk", '] [{"text":"x"}]', ',{"text":"x"}', ',{"text":"x"}] junk'])
def test_payloads_that_close_the_array_early(spark, tail):
    bad = '{"author_id":"1","text":"hi"}' + tail
    assert one(spark, bad, lambda c: M.parse_message(c)["text"]) is None
    assert one(spark, bad, lambda c: M.validation_reason(c.cast("binary"))) == "not_json"


def test_fixed_point_after_thousands_of_passes(spark):
    rows = spark.createDataFrame([("a", "x" + "rt" * 5000 + " fine"), ("b", "fine words"), ("c", None), ("d", "")],
                                 "id string, text string")
    got = {r["id"]: (r["text"], r["passes"]) for r in clean_to_fixed_point(rows, ["the"]).collect()}
    # 5,000 endings go one by one, then the "x" that is left.
    assert got == {"a": ("fine", 5001), "b": ("fine words", 0), "d": ("", 0)}


def test_very_long_stop_word_list(spark):
    stop = [f"w{i}" for i in range(150_000)] + ["hello", "two words", "\u00fcber"]
    assert one(spark, "hello w7 w150000  w149999 \u00fcber words", lambda c: T.remove_stop_words(c, stop)) == "w150000 words"
    assert one(spark, "Hello W7 two", lambda c: T.filter_stop_word_tokens(c, stop)) == ["two"]
    assert one(spark, "Hello there", lambda c: T.clean_message_text(c, stop)) == "there"
    for text in ("", "hello"):
        assert one(spark, text, lambda c: T.remove_stop_words(c, stop)) == ""
    assert one(spark, None, lambda c: T.remove_stop_words(c, stop)) is None
