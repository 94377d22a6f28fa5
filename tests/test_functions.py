"""Golden cases for the column functions, with odd inputs (NULL, blank,
Unicode spaces, combining marks, emoji, broken UTF-8).  All inputs below are
made up for the tests."""

import pytest
from pyspark.sql import functions as F

import textmodel as M
from scrubline.functions import messages as MS
from scrubline.functions import text as T

STOP = ["i", "me", "the", "is", "not", "a", "and", "of", "it", "that", "this", "to", "can", "do", "will", "what"]


def apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    return [r[0] for r in df.select(fn(F.col("text"))).collect()]


NOISE = [
    ("Hello, World!", "hello world"),
    ("RT @bob: Spark is great https://t.co/abc123", " spark great"),
    ("see https://blog.example.com/post", "see compost"),
    ("see http://my-site.com", "see httpmysitecom"),
    ("see https://www.example.com/a/b/?page=2", "see page"),
    ("see www.example.com", "see wwwexamplecom"),
    ("mail bob@example.com", "mail bobcom"),
    ("well-known #BigData covid19 b2b", "wellknown bigdata covid"),
    ("caf\xe9 don\N{RIGHT SINGLE QUOTATION MARK}t don't", " dont"),
    ("abc@\xe9a def", "abc def"),
    ("foo\xa0bar\x1fbaz", "foo bar baz"),
    ("abc\N{ARABIC-INDIC DIGIT THREE}def", "abcdef"),
    ("great\N{GRINNING FACE} day", " day"),
    ("  one\ntwo ", "one two"),
    ("12 !! ab", ""),
    ("", ""),
    (None, None),
]

ABBREV = [
    ("Thats it ive im ya", "that is it i have i am yeah"),
    ("cant dont wont id", "can not do not will not i would"),
    ("wth r u k sux", "what the hell are you OK sucks"),
    ("nooo cooo coool not", "no cool coool not"),
    ("RT start the art", "sta the a"),
    ("one rt two", "one  two"),
    ("newtfoo", "newhat the fuckoo"),
    ("u.s. don't", "you.s. don't"),
    ("\xe9r u\xb2 \xfcber", "\xe9r u\xb2 \xfcber"),
    ("e\N{COMBINING ACUTE ACCENT}r", "e\N{COMBINING ACUTE ACCENT}are"),
    ("\tK\n", "OK"),
    ("rtrt", "rt"),
    ("", ""),
    (None, None),
]


@pytest.mark.parametrize("fn,cases", [(T.remove_noise, NOISE), (T.expand_abbreviations, ABBREV)])
def test_golden(spark, fn, cases):
    assert apply(spark, fn, [c[0] for c in cases]) == [c[1] for c in cases]


def test_single_steps(spark):
    assert apply(spark, T.remove_urls, ["see https://blog.example.com/post", "www.example.com", "HTTPS://a.b"]) == \
        ["see .com/post", "www.example.com", "HTTPS://a.b"]
    assert apply(spark, T.remove_mentions, ["hi @bob_99: ok", "bob@example.com", "a @ b", None]) == \
        ["hi : ok", "bob.com", "a @ b", None]
    assert apply(spark, T.remove_punctuation, ["well-known", "don't", "\xbfque’s"]) == \
        ["wellknown", "dont", "\xbfque’s"]
    assert apply(spark, T.remove_digits, ["covid19", "b2b", "x²Ⅳ３"]) == ["covid", "bb", "x²Ⅳ"]
    assert apply(spark, T.keep_plain_words, ["Abc def ghi", "ab c.d_e f9z", "x"]) == [" def ghi", " c.d_e f9z", ""]
    assert apply(spark, T.lowercase, ["İ", "ΟΣ Σ", "ABC"]) == ["i̇", "ος σ", "abc"]
    assert apply(spark, T.strip_non_ascii, ["caf\xe9 \N{GRINNING FACE}!", "a\x00b\x7fc\td~", ""]) == ["caf !", "abc\td~", ""]


def test_blank(spark):
    values = [" \t\n", "", " a ", "\xa0\x1c", "\N{ZERO WIDTH SPACE}", None]
    assert apply(spark, T.blank_flag, values) == ["True", "False", "False", "True", "False", None]
    assert apply(spark, T.is_blank, values) == [True, False, False, True, False, None]


def test_stop_words(spark):
    stop = M.load_stop(["the", "is", "not", "i", None, "", " a\r"])
    values = ["the quick  brown\tfox", "The fox, the.", "is not", "i would", "fox fox", "", None, "a b"]
    assert apply(spark, lambda c: T.remove_stop_words(c, stop), values) == \
        ["quick brown fox", "The fox, the.", "", "would", "fox fox", "", None, "b"]
    tokens = apply(spark, lambda c: T.filter_stop_word_tokens(c, ["the", "AND"]), ["The Fox and THE fox", " ", None])
    assert tokens == [["Fox", "fox"], [], None]


PIPELINE = [
    ("RT @bob: Spark is great https://t.co/abc123", "spark great"),
    ("I don't think that's cooo", "think cool"),
    ("u r k im id ya", ""),
    ("Start the report", "sta repo"),
    ("The art of it", ""),
    ("This sux, NOOO!", "sucks"),
    ("Spark spark STREAMS 2024", "spark spark streams"),
    ("wtfrt cart", "what fuck ca"),
]


def test_fused_cleaning_needs_few_patterns(spark):
    """Patterns that look for whole words took half of the cleaning's time."""
    cleaned = spark.range(1).select(T.clean_message_text(F.col("id").cast("string"), ["the"]))
    assert cleaned._jdf.queryExecution().analyzed().toString().split("\n")[0].count("regexp_replace(") <= 5


def test_clean_pass_and_fused(spark):
    stop = M.load_stop(STOP)
    values = [p[0] for p in PIPELINE] + [None, "", "   "]
    want = [M.clean_pass(v, stop) if v is not None else None for v in values]
    assert apply(spark, lambda c: T.clean_pass(c, stop), values) == want
    assert apply(spark, lambda c: T.clean_message_text(c, stop), values) == want
    assert want[:3] == ["spark great", "think cool", ""]


@pytest.mark.parametrize("payload", [
    b'{"author_id":"1","text":"hi"}', b'{"author_id":42,"text":"hi","x":1}', b'{"text":"hi"}',
    b'{"author_id":"1"}', b'{"author_id":"1","text":{"a": 1}}', b'{"Author_ID":"1","TEXT":"hi"}',
    b'[{"author_id":"1","text":"hi"}]', b"not json", b"", None, b' \n{"text":"a"}\r\n',
    b'{"text":"a"} trailing', b'{"text":"a"}{"text":"b"}', b'{"text":NaN}', b'{"text":true}',
    b'{"text":null,"author_id":5}', b'"just a string"', b"null",
    # deliberately corrupted UTF-8, made up for the test
    b'{"text":"caf\xc3"}', b"\xed\xa0\x80", b'\xef\xbb\xbf{"text":"bom"}',
])
def test_parse_and_validate(spark, payload):
    df = spark.createDataFrame([(payload,)], "value binary")
    r = df.select(MS.decode_payload("value").alias("s"), MS.parse_payload("value").alias("m"),
                  MS.validation_reason("value").alias("why")).collect()[0]
    assert r["s"] == M.decode(payload)
    got = (None, None) if r["m"] is None else (r["m"]["author_id"], r["m"]["text"])
    want = M.parse(payload)
    if payload == b'{"author_id":"1","text":{"a": 1}}':
        want = ("1", '{"a":1}')
    assert got == want
    assert r["why"] == M.reason(payload)


def test_encode_and_id(spark):
    df = spark.createDataFrame([("1", "hi"), (None, "hi"), ("1", None), (None, None)], "author_id string, text string")
    assert [r[0] for r in df.select(MS.encode_message("author_id", "text")).collect()] == \
        ['{"author_id":"1","text":"hi"}', '{"text":"hi"}', '{"author_id":"1"}', "{}"]
    pos = spark.createDataFrame([("social.posts.raw", 3, 1048576)], "topic string, partition int, offset bigint")
    assert pos.select(MS.record_id()).first()[0] == "social.posts.raw/3/1048576"


def test_key_id(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 1)], "k string, n int")
    ids = [r[0] for r in df.select(MS.key_id("k", "n")).collect()]
    assert ids[0] == ids[1] and len(set(ids)) == 3
    assert len({r[0] for r in df.select(MS.key_id()).collect()}) == 4


def test_stop_words_by_join_equals_inline(spark):
    from scrubline.operators.cleaning import remove_stop_words_joined
    stop = ["the", "is", "not", "i", "a"]
    values = ["the quick  brown\tfox", "The fox, the.", "is not", "i would", "fox fox", "", None, "a b", "  "]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, text string")
    words = spark.createDataFrame([(w,) for w in stop + ["the"]], "word string")
    for bound_df in (words,):
        got = {r["id"]: r["text"] for r in remove_stop_words_joined(df, bound_df, ["id"]).collect()}
        want = {str(i): (None if v is None else M.remove_stop(v, set(stop))) for i, v in enumerate(values)}
        assert got == want


def test_command_line_lists_jobs(capsys):
    from scrubline.__main__ import jobs, main
    names = jobs()
    assert "word_count_after_cleaning" in names and "stop_words" not in names and "raw_records" not in names
    assert main(["--list"]) == 0
    assert "clean_text" in capsys.readouterr().out.split()


def test_abbreviations_after_noise(spark):
    """The texts are made up for the test."""
    texts = ["Thats COOOL, dont start; wtfrt ive", "rt part nooo r u ok", "wth sux cooo cant@x wont!", "a rt", "", "  start  the art", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select(T.remove_noise("text").alias("text"))
    rows = df.select(T.expand_abbreviations("text").alias("a"), T.expand_abbreviations("text", after_noise=True).alias("b")).collect()
    assert [r["a"] for r in rows] == [r["b"] for r in rows]
