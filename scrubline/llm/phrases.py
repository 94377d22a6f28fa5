"""Mine phrases: runs of two to five words that occur often, scored by how much
more often their parts meet than chance would have it.

Every word starts a suffix, of which the first five words matter.  Suffixes are
routed to groups by their leading words, and each group is sorted by multikey
three-way quicksort down to the fifth word.  The suffixes that equal the pivot
at some depth share a phrase, and their number is its count; partitions below
the least count are abandoned unsorted.

Words that occur very often would make their groups large.  A suffix is
therefore routed by its leading words up to the first one that is not common.
Shorter phrases, of common words only, travel as suffixes of their own, which
end there.  Equal suffixes are added up before they are sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.llm import ragged
from scrubline.operators.joins import broadcast_if_small
from scrubline.runtime import materialize

MOST_WORDS = 5
#: Words that every task knows by number, the most frequent first; further
#: words go by their hash.
NUMBERED = 2_000_000
#: A word with so many occurrences is common.
COMMON = 250_000
#: Suffixes in a group, on average, and those that a task adds up before sending them.
GROUP, HELD = 1_000_000, 2_000_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[[*b".,;:!?\n\v\f\r"]] = True
_IS_WORD = ~_IS_BREAK
_IS_WORD[[*b" \t"]] = False
_HASHED = np.uint64(1 << 63)


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, word and n, the word's occurrences in the texts of ``docs``."""
    lower = F.translate("text", _CAPITALS, _CAPITALS.lower())
    words = docs.select("lang", F.explode(F.split(lower, "[ \t.,;:!?\n-\r]+")).alias("word")).where("word != ''")
    return words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))


class WordKeys:
    """Numbers for words of a language: 1 for the most frequent, and so on.

    Other words get 0 if ``complete``, else a hash above all numbers."""

    def __init__(self, langs: pa.Array, words: pa.Array, complete: bool):
        hashes = self._mixed(_column_hashes(langs), _column_hashes(words))
        order = np.argsort(hashes)
        self.hashes, self.numbers, self.complete = hashes[order], order.astype(np.uint64) + np.uint64(1), complete
        self.dtype = np.dtype(np.uint32 if complete else np.uint64)

    @staticmethod
    def _mixed(lang: np.ndarray, word: np.ndarray) -> np.ndarray:
        return ragged.mix(lang * np.uint64(3) + word)

    def find(self, lang: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Keys of words, given the hashes of their languages and of themselves."""
        hashes = self._mixed(lang, word)
        other = np.zeros(len(hashes), np.uint64) if self.complete else hashes | _HASHED
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            other = np.where(self.hashes[at] == hashes, self.numbers[at], other)
        return other.astype(self.dtype)


def _column_hashes(column: pa.Array) -> np.ndarray:
    data, offsets = ragged.utf8(column)
    return ragged.hash_spans(data, offsets[:-1], offsets[1:])


def word_sequence(keys: WordKeys, langs: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The keys of all words of some texts in order, with 0 between pieces."""
    data = ragged.LOWER[data]
    starts, ends, at = ragged.runs(_IS_WORD[data], offsets)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    piece = np.cumsum(_IS_BREAK[data], dtype=np.int64)[starts] + row
    place = np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=piece[:1]) != 0)
    sequence = np.zeros(len(starts) and int(place[-1]) + 2, keys.dtype)
    sequence[place] = keys.find(_column_hashes(langs)[row], ragged.hash_spans(data, starts, ends))
    return sequence


def _added_up(suffixes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different suffixes (columns) with the sums of their counts."""
    hashes = np.zeros(len(counts), np.uint64)
    for words in suffixes:
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + words
    order = np.argsort(ragged.mix(hashes))
    suffixes = suffixes[:, order]
    first = np.flatnonzero(np.concatenate([[True], (suffixes[:, 1:] != suffixes[:, :-1]).any(axis=0)])[:len(counts)])
    return suffixes[:, first], np.add.reduceat(counts[order], first) if len(first) else counts


def _route(words: np.ndarray) -> np.ndarray:
    route = np.zeros(words.shape[1], np.uint64)
    for own in words:
        route = ragged.mix(route * np.uint64(31) + own)
    return route


def routed_suffixes(sequence: np.ndarray, common: int, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, words (one column per suffix, 0 behind its end) and count of the
    suffixes to send.  Keys from 1 to ``common`` are those of common words."""
    padded = np.concatenate([sequence, np.zeros(MOST_WORDS, sequence.dtype)])
    start = np.flatnonzero((padded[:-1] != 0) & (padded[1:] != 0))
    words = np.stack([padded[start + k] for k in range(MOST_WORDS)])
    for k in range(2, MOST_WORDS):
        words[k][words[k - 1] == 0] = 0
    words, counts = _added_up(words, np.ones(len(start), np.int64))
    is_common = (words != 0) & (words <= common)
    is_common[1] &= is_common[0]
    kept, open_ = [], np.ones(len(counts), bool)
    for k in range(1, MOST_WORDS):  # open_: the first k words decide nothing yet
        decided = open_ & ~is_common[k] & (words[k] != 0)
        kept.append((_route(words[:k + 1, decided]), words[:, decided], counts[decided]))
        open_ &= is_common[k]
        short = words[:, open_]
        short[k + 1:] = 0
        short, sums = _added_up(short, counts[open_])
        kept.append((_route(short[:k + 1]), short, sums))
    route, words, counts = (np.concatenate([x[i] for x in kept], axis=-1) for i in range(3))
    return (route % np.uint64(groups)).astype(np.int32), words, counts


def _packed(words: np.ndarray, counts: np.ndarray) -> bytes:
    """Suffixes and counts with equal bytes of all numbers together, which compresses well."""
    table = np.concatenate([words, counts[None].astype(words.dtype)])
    return table.reshape(-1).view(np.uint8).reshape(-1, table.itemsize).T.tobytes()


def _unpacked(value: bytes, dtype: np.dtype) -> np.ndarray:
    flat = np.ascontiguousarray(np.frombuffer(value, np.uint8).reshape(dtype.itemsize, -1).T).view(dtype)
    return flat.reshape(MOST_WORDS + 1, -1)


def _router(keys: WordKeys, common: int, groups: int):
    def send(sequences: list[np.ndarray]) -> pa.RecordBatch:
        group, words, counts = routed_suffixes(np.concatenate(sequences), common, groups)
        order = np.argsort(group, kind="stable")
        group, words, counts = group[order], words[:, order], counts[order]
        cuts = np.flatnonzero(np.diff(group, prepend=-1))
        rows = [_packed(words[:, a:b], counts[a:b]) for a, b in zip(cuts, [*cuts[1:], len(group)])]
        return pa.RecordBatch.from_arrays([pa.array(group[cuts]), pa.array(rows, pa.binary())], ["group", "suffixes"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows, data, offsets in ragged.slices(batches):
            held.append(word_sequence(keys, rows.column("lang"), data, offsets))
            size += len(held[-1])
            if size >= HELD:
                yield send(held)
                held, size = [], 0
        if size:
            yield send(held)
    return route


def frequent_prefixes(words: np.ndarray, counts: np.ndarray, least: int, common: int) -> list[tuple[int, int, int]]:
    """Multikey three-way quicksort of pointers to suffixes.  Gives (a suffix
    that starts with it, number of words, count) for each phrase of two or more
    words with a count of at least ``least``.

    A phrase of common words only is counted by the suffixes that end with it."""
    found, stack = [], [(np.arange(len(counts)), 0, True)]
    while stack:
        rows, depth, all_common = stack.pop()
        if counts[rows].sum() < least:
            continue
        own = words[depth][rows]
        pivot = own[len(own) // 2]
        stack += [(rows[own < pivot], depth, all_common), (rows[own > pivot], depth, all_common)]
        if pivot == 0:
            continue
        same, only = rows[own == pivot], all_common and pivot <= common
        ended = same[words[depth + 1][same] == 0] if only and depth + 1 < MOST_WORDS else same
        size = int(counts[ended].sum())
        if depth and size >= least:
            found.append((int(same[0]), depth + 1, size))
        if depth + 1 < MOST_WORDS:
            stack.append((same, depth + 1, only))
    return found


def _miner(dtype: np.dtype, least: int, common: int):
    def mine(rows: pd.DataFrame) -> pd.DataFrame:
        table = np.concatenate([_unpacked(value, dtype) for value in rows["suffixes"]], axis=1)
        words, counts = table[:MOST_WORDS], table[MOST_WORDS].astype(np.int64)
        found = frequent_prefixes(words, counts, least, common)
        return pd.DataFrame({"keys": [words[:size, at].astype(np.int64) for at, size, _ in found],
                             "a": np.array([n for *_, n in found], np.int64)})
    return mine


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """lang, words (array) and a, the count, of all phrases of two to five words
    with at least ``least`` occurrences; ``words`` is the table of ``word_counts``."""
    frequent = words.where(F.col("n") >= least)
    numbered = frequent.orderBy(F.desc("n"), "lang", "word").limit(NUMBERED + 1).toArrow()
    keys = WordKeys(*(numbered.column(c).slice(0, NUMBERED).combine_chunks() for c in ("lang", "word")), len(numbered) <= NUMBERED)
    common = int((numbered.column("n").to_numpy()[:NUMBERED] >= COMMON).sum())
    groups = 1 + (words.agg(F.sum("n")).first()[0] or 0) // GROUP

    def add_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = keys.find(*(_column_hashes(batch.column(c)) for c in ("lang", "word"))).astype(np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("word"), pa.array(found)], ["lang", "word", "key"])
    routed = docs.select("lang", "text").mapInArrow(_router(keys, common, groups), "group int, suffixes binary")
    found = materialize(routed.groupBy("group").applyInPandas(_miner(keys.dtype, least, common), "keys array<long>, a long"),
                        "phrase-keys")
    spelled = frequent.mapInArrow(add_key, "lang string, word string, key long")
    return (found.select("keys", "a", F.posexplode("keys").alias("at", "key")).join(broadcast_if_small(spelled), "key")
            .groupBy("keys").agg(F.first("lang").alias("lang"), F.first("a").alias("a"),
                                 F.sort_array(F.collect_list(F.struct("at", "word"))).alias("w"))
            .select("lang", F.col("w.word").alias("words"), "a"))


def score() -> Column:
    """floor(1000 * a * n / (l * r)), exact also where products need more than 64 bits."""
    a, n, left, right = (f"cast({c} as decimal(18, 0))" for c in "anlr")
    return F.expr(f"(1000 * {a} * {n}) div ({left} * {right})")


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The best ``most`` phrases of each language of ``docs`` (text, lang).

    Gives lang, rank, phrase (joined by blanks), a (its occurrences), n (all
    words of the language), l and r (occurrences of its two parts) and score,
    floor(1000 * a * n / (l * r)) of the cut into parts with the lowest score.
    Phrases that occur only inside the same longer phrase are left out.

    Texts are cut into pieces at ``.,;:!?`` and line ends and into words at
    blanks and tabs; A-Z count as a-z.  Null lang counts as ``und``; null and
    empty texts have no words; repeated rows count each; an empty table gives no phrases."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = materialize(word_counts(docs), "phrase-words")
    phrases = materialize(frequent_phrases(docs, words, least), "phrases")
    longer = phrases.where(F.size("words") > 2)
    inside = longer.select("lang", "a", F.explode(F.array(
        F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1))).alias("words"))
    counts = phrases.select("lang", "words", F.col("a").alias("f")).union(
        words.where(F.col("n") >= least).select("lang", F.array("word"), "n"))
    cuts = phrases.join(inside, ["lang", "words", "a"], "left_anti").withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
    left, right = (counts.select("lang", F.col("words").alias(part), F.col("f").alias(name)) for part, name in (("head", "l"), ("tail", "r")))
    cuts = (cuts.withColumn("head", F.slice("words", F.lit(1), F.col("k"))).withColumn("tail", F.expr("slice(words, k + 1, size(words) - k)"))
            .join(left, ["lang", "head"]).join(right, ["lang", "tail"])
            .join(F.broadcast(words.groupBy("lang").agg(F.sum("n").alias("n"))), "lang"))
    scored = (cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(score().alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
    # First the best of each share of a language, so that no task sorts all its phrases.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    some = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("rank") <= most)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
