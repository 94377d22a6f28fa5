"""Column -> Column text cleaners.

Each function takes a string Column and returns a string Column (NULL in,
NULL out).  All of them are built from Spark's native string and regular
expression functions, so they run on the JVM inside whole-stage code
generation and need no Python workers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions import patterns as P

# Longest word list written as an IN expression; planning one takes minutes at 100,000 words.
MAX_IN_WORDS = 5_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Unicode full lower-case mapping (final sigma included, no locale)."""
    return F.lower(_col(c))


def remove_urls(c: Column | str, pattern: str = P.URL_PATTERN) -> Column:
    """Delete every web link the (narrow) link pattern matches."""
    return F.regexp_replace(_col(c), pattern, "")


def remove_mentions(c: Column | str) -> Column:
    """Delete every '@' followed by one or more word characters."""
    return F.regexp_replace(_col(c), P.MENTION_PATTERN, "")


def remove_punctuation(c: Column | str) -> Column:
    """Delete the 32 ASCII punctuation characters, leaving no gap."""
    return F.regexp_replace(_col(c), P.PUNCTUATION_CLASS, "")


def remove_digits(c: Column | str) -> Column:
    """Delete decimal digits of any script, also inside words."""
    return F.regexp_replace(_col(c), P.DIGIT_CLASS, "")


def spaces_to_blanks(c: Column | str) -> Column:
    """Map every white-space character to a plain space (one pass)."""
    return F.translate(_col(c), P.SPACE_STRING, " " * len(P.SPACE_STRING))


def whitespace_tokens(c: Column | str) -> Column:
    """Split on runs of (Unicode) white space; blank text gives []."""
    trimmed = F.trim(spaces_to_blanks(c))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " +"))


def strip_whitespace(c: Column | str) -> Column:
    """Delete white space at both ends (inner spacing stays)."""
    return F.btrim(_col(c), F.lit(P.SPACE_STRING))


def keep_plain_words(c: Column | str, word: str = P.PLAIN_WORD) -> Column:
    """Keep whole tokens matching ``word``; join them with single spaces.

    When the first token is dropped and a later one kept, the result starts
    with one space, as the live job's cleaner produces it.
    """
    c = spaces_to_blanks(c)
    kept = F.filter(F.split(c, " "), lambda t: t.rlike(r"\A" + word + r"\z"))
    first_kept = c.rlike(r"\A *" + word + r"(?: |\z)")
    joined = F.array_join(kept, " ")
    return F.when(first_kept | (F.size(kept) == 0), joined).otherwise(F.concat(F.lit(" "), joined))


def remove_noise(c: Column | str) -> Column:
    """The first cleaner: lower-case, delete links, mentions, punctuation and
    digits, then keep the tokens of three or more letters a-z.

    Punctuation and digits are deleted in one pass: both are single-character
    deletions, so their order does not matter.
    """
    c = lowercase(c)
    c = remove_urls(c)
    c = remove_mentions(c)
    c = F.regexp_replace(c, P.PUNCTUATION_CLASS[:-1] + P.DIGIT_CLASS + "]+", "")
    return keep_plain_words(c)


def apply_abbreviation_rules(
    c: Column | str,
    rules: Sequence[tuple[str, str, str]] = P.ABBREVIATION_RULES,
    word_class: str = P.WORD_CLASS,
) -> Column:
    """Apply the ordered rewrite rules, each to the previous result."""
    c = _col(c)
    for body, scope, replacement in rules:
        c = F.regexp_replace(c, P.rule_pattern(body, scope, word_class), replacement)
    return c


def expand_abbreviations(
    c: Column | str, rules: Sequence[tuple[str, str, str]] = P.ABBREVIATION_RULES, after_noise: bool = False
) -> Column:
    """The second cleaner: lower-case, rewrite chat abbreviations, trim.

    ``after_noise`` says that ``remove_noise`` made the text.  It holds only words
    of three or more letters a-z then, which plain patterns find faster."""
    if after_noise:
        return strip_whitespace(apply_abbreviation_rules(c, _REACHABLE_AFTER_NOISE, "[a-z]"))
    return strip_whitespace(apply_abbreviation_rules(lowercase(c), rules))


def is_one_of(token: Column, words: Sequence[str]) -> Column:
    """Whether a token equals one of ``words``.

    A long list becomes a single constant: its words in buckets by checksum, so
    that each token is compared with a few words only.  Blanks and line ends
    separate words there; tokens never hold them."""
    if len(words) <= MAX_IN_WORDS:
        return token.isin(list(words))
    buckets: list[list[str]] = [[] for _ in range(len(words) // 4)]
    for w in words:
        if " " not in w and "\n" not in w:
            buckets[zlib.crc32(w.encode()) % len(buckets)].append(w)
    table = F.split(F.lit("\n".join(f" {' '.join(b)} " if b else "" for b in buckets)), "\n")
    bucket = F.get(table, (F.crc32(token) % len(buckets)).cast("int"))
    return bucket.contains(F.concat(F.lit(" "), token, F.lit(" ")))


def remove_stop_words(c: Column | str, stop_words: Iterable[str]) -> Column:
    """The third cleaner: drop tokens equal to a stop word (exact match),
    join the rest with single spaces.  Order and repeats are kept."""
    words = sorted(set(stop_words))
    tokens = whitespace_tokens(c)
    if words:
        tokens = F.filter(tokens, lambda t: ~is_one_of(t, words))
    return F.array_join(tokens, " ")


def filter_stop_word_tokens(c: Column | str, stop_words: Iterable[str]) -> Column:
    """Split into tokens and drop those whose lower-case form is a lower-cased
    stop word.  Returns ARRAY<STRING>; the kept tokens keep their case."""
    words = sorted({w.lower() for w in stop_words})
    tokens = whitespace_tokens(c)
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~is_one_of(F.lower(t), words))


def strip_non_ascii(c: Column | str) -> Column:
    """Keep only code points 1 to 126 (no transliteration)."""
    return F.regexp_replace(_col(c), P.NON_ASCII_CLASS, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is non-empty and every character is white space."""
    return _col(c).rlike(r"\A" + P.SPACE_CLASS + r"+\z")


def blank_flag(c: Column | str) -> Column:
    """``is_blank`` as the text 'True' / 'False' (NULL stays NULL)."""
    b = is_blank(c)
    return F.when(b, F.lit("True")).when(~b, F.lit("False"))


def clean_pass(c: Column | str, stop_words: Iterable[str]) -> Column:
    """One pass of the live job's cleaning, composed from the three cleaners.

    The result may be the empty string.  This is the composed form; see
    ``clean_message_text`` for the faster equivalent used by the jobs.
    """
    return remove_stop_words(expand_abbreviations(remove_noise(c)), stop_words)


# Rules that can still fire after ``remove_noise``: its output holds only
# tokens of three or more letters a-z, so the rules for the one- and
# two-letter words (im, ya, id, r, u, k) never match and are left out.
_REACHABLE_AFTER_NOISE = tuple(
    r for r in P.ABBREVIATION_RULES if r[0] not in ("im", "ya", "id", "r", "u", "k")
)


def _expand_plain_words(words: Column) -> Column:
    """The abbreviation rules over an array of words of three or more letters a-z,
    as one text with blanks between and around the words.

    Every word has a blank of its own on both sides, so a whole word is found by
    plain string search, which is much faster than a pattern."""
    x = F.concat(F.lit(" "), F.array_join(words, "  "), F.lit(" "))
    for body, scope, replacement in _REACHABLE_AFTER_NOISE:
        before, after = {"word": (" ", " "), "any": ("", ""), "end": ("", " ")}[scope]
        found, new = before + body + after, before + replacement.replace(" ", "  ") + after
        x = F.regexp_replace(x, found, new) if "+" in body else F.replace(x, F.lit(found), F.lit(new))
    return x


def clean_message_text(c: Column | str, stop_words: Iterable[str]) -> Column:
    """One cleaning pass, fused: equal to ``clean_pass`` for every input.

    After noise removal the text holds only a-z words, and every rewrite rule
    matches letters only, so whole words are found between blanks, the trim step
    is subsumed by the final re-split, and the unreachable rules are skipped.
    """
    words = sorted(set(stop_words))
    x = lowercase(c)
    x = remove_urls(x)
    x = remove_mentions(x)
    x = spaces_to_blanks(F.regexp_replace(x, P.PUNCTUATION_CLASS[:-1] + P.DIGIT_CLASS + "]+", ""))
    kept = F.regexp_extract_all(x, F.lit("(?<![^ ])[a-z]{3,}(?![^ ])"), 0)
    tokens = F.split(_expand_plain_words(kept), " ")
    if words:
        tokens = F.filter(tokens, lambda t: (t != "") & ~is_one_of(t, words))
    else:
        tokens = F.filter(tokens, lambda t: t != "")
    return F.array_join(tokens, " ")
