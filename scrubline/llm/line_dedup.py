"""Delete passages that earlier documents already hold.

Documents that share a passage are found through hashes of rare runs of words.
Each run starts with a line, or with a word that its neighbours alone select
(winnowing), so a passage gives the same hashes wherever it stands: one at least if
it has ``LEAST_WORDS`` + ``SPAN`` - 1 words.  A run leads from each document to one earlier document that holds it.
The two are aligned with patience diff, and the common blocks are deleted from the
later one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm import ragged
from scrubline.operators.joins import broadcast_if_small
from scrubline.runtime import materialize

#: Shorter repeated runs of words stay: they also meet by chance.
LEAST_WORDS = 20
#: Among so many neighbouring words, one at least starts a hashed run.
SPAN = 28
#: Parts of the documents that hold a run.  Each has an earliest document of its
#: own, to which the others lead, so that no document is aligned with all others.
PARTS = 32

_SPACE = b" \t\n\v\f\r"


def _run_starts(words: np.ndarray, row: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Indexes of the words that start a run: the first of each line, and the
    last smallest hash among any ``SPAN`` neighbours in a row."""
    starts = np.ones(len(words), bool)
    starts[1:] = line[1:] != line[:-1]
    count = len(words) - SPAN + 1
    if count > 0:
        least, place = words[:count].copy(), np.zeros(count, np.int64)
        for k in range(1, SPAN):
            other = words[k:k + count]
            place[other <= least] = k
            np.minimum(least, other, out=least)
        inside = np.flatnonzero(row[:count] == row[SPAN - 1:])
        starts[inside + place[inside]] = True
    return np.flatnonzero(starts)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, where each starts, and the offsets of each row's words."""
    starts, ends, at = ragged.runs(~ragged.IS_SPACE[data], offsets)
    return ragged.hash_spans(data, starts, ends), starts, at


def run_hashes(data: np.ndarray, offsets: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the selected runs of ``least_words`` words in some texts."""
    words, starts, at = _words(data, offsets)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    first = _run_starts(words, row, np.cumsum(data == ord("\n"))[starts] + row)
    first = first[first + least_words <= at[row[first] + 1]]
    return row[first], ragged.hash_runs(words, first, first + least_words)


def _hashed(least_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in ragged.slices(batches):
            row, hashes = run_hashes(data, offsets, least_words)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(row)), pa.array(hashes.view(np.int64))], ["doc_id", "h"])
    return find


def _in_order(places: list[int]) -> list[int]:
    """Indexes of a longest increasing part of ``places``, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below: list[int] = []
    for i, place in enumerate(places):
        pile = bisect_left(tops, place)
        below.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [place], [i]
    chosen, i = [], piles[-1] if piles else -1
    while i >= 0:
        chosen.append(i)
        i = below[i]
    return chosen[::-1]


def common_blocks(later: np.ndarray, earlier: np.ndarray, least_words: int) -> list[tuple[int, int]]:
    """Blocks (first word, end) of ``later`` that ``earlier`` holds too, both given
    as word hashes, of ``least_words`` words or more.

    Runs of so many words that both hold are joined to blocks, and those in the
    same order on both sides are aligned.  What is left is aligned again, so blocks
    that changed places or repeat are found as well."""
    if len(later) >= least_words and np.array_equal(later, earlier):
        return [(0, len(later))]

    def grams(words: np.ndarray) -> np.ndarray:
        first = np.arange(max(0, len(words) - least_words + 1))
        return ragged.hash_runs(words, first, first + least_words)
    known, place = np.unique(grams(earlier), return_index=True)
    own = grams(later)
    if len(known) == 0 or len(own) == 0:
        return []
    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
    i = np.flatnonzero(known[at] == own)
    j = place[at[i]]
    cuts = np.flatnonzero(np.concatenate([[True], np.diff(i) != 1])[:len(i)])
    ends = np.append(cuts[1:], len(i)) - 1
    left = list(zip(i[cuts].tolist(), (i[ends] + least_words).tolist(), j[cuts].tolist()))
    blocks: list[tuple[int, int]] = []
    while left:
        aligned = set(_in_order([place for *_, place in left]))
        blocks += [left[n][:2] for n in sorted(aligned)]
        left = [block for n, block in enumerate(left) if n not in aligned]
    return blocks


def without_words(text: str, blocks: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the words in ``blocks`` (first, end), and how many lines
    lost all their words; these go as a whole."""
    data = text.encode()
    flat = np.frombuffer(data, np.uint8)
    starts, ends, _ = ragged.runs(~ragged.IS_SPACE[flat], np.array([0, len(data)]))
    gone = np.zeros(len(starts), bool)
    for first, end in blocks:
        gone[first:end] = True
    stops = np.append(np.flatnonzero(flat == ord("\n")), len(data))
    kept, lines, at, word = [], 0, 0, 0
    for stop, last in zip(stops.tolist(), np.searchsorted(starts, stops).tolist()):
        left = np.flatnonzero(~gone[word:last]) + word
        if len(left) == last - word:
            kept.append(data[at:stop])
        elif len(left) == 0:
            lines += 1
        else:
            cuts = np.flatnonzero(np.diff(left) != 1)
            runs = zip([left[0], *left[cuts + 1]], [*left[cuts], left[-1]])
            rest = b"".join(data[starts[i]:starts[j + 1] if j + 1 < last else ends[j]] for i, j in runs)
            kept.append(data[at:starts[word]] + rest.rstrip(_SPACE) + data[ends[last - 1]:stop])
        at, word = stop + 1, last
    return b"\n".join(kept).decode(), lines


def without_passages(text: str, sources: list[str], least_words: int = LEAST_WORDS) -> tuple[str, int]:
    """``text`` without the passages that ``sources`` hold, and how many lines went as a whole."""
    words, _, at = _words(*ragged.utf8(pa.array([text, *sources], pa.large_string())))
    parts = [words[a:b] for a, b in zip(at, at[1:])]
    blocks = [block for source in parts[1:] for block in common_blocks(parts[0], source, least_words)]
    return without_words(text, blocks) if blocks else (text, 0)


def _cleaner(least_words: int):
    def clean(text: pa.Array, sources: pa.Array) -> pa.Array:
        out = [own.as_py() and dict(zip(("text", "lines"), without_passages(own.as_py(), found.as_py(), least_words)))
               for own, found in zip(text, sources)]
        return pa.array([x or None for x in out], pa.struct([("text", pa.string()), ("lines", pa.int32())]))
    return clean


def earlier_sources(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Pairs (doc_id, source): for each selected run of a document that an earlier
    one holds too, one such earlier document."""
    runs = docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(
        _hashed(least_words), "doc_id long, h long")
    runs = materialize(runs, "passage-runs").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    first = runs.groupBy("h", "part").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
    shared = first.groupBy("h").agg(F.min("source").alias("first"), F.max("last").alias("last"),
                                    F.collect_list(F.struct("part", "source")).alias("parts")).where("first < last")
    shared = shared.select("h", "first", F.explode("parts").alias("p")).select("h", "first", "p.*")
    source = F.when(F.col("source") < F.col("doc_id"), F.col("source")).otherwise(F.col("first"))
    return (runs.join(shared, ["h", "part"]).select("doc_id", source.alias("source"))
            .where("source < doc_id").distinct())


def dedup_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with repeated passages
    deleted from all but the document with the smallest doc_id, and a column
    ``lines_removed`` (replaced if present) that counts lines deleted whole.

    Passages are compared word by word; white space makes no difference.  Where
    different earlier documents hold parts of a passage, fewer than
    ``least_words`` + ``SPAN`` - 1 words at an end of a part can stay.  Every row stays, with an empty text if all its words were repeated.  Blank lines
    are kept and do not end a passage.  Null texts stay null.  Rows with equal
    doc_id are copies of one document and keep equal texts; rows without doc_id
    stay as they are."""
    pairs = materialize(earlier_sources(docs, least_words), "passage-pairs")
    texts = docs.select(F.col("doc_id").alias("source"), F.col("text").alias("held")).where("held is not null")
    sources = (texts.join(broadcast_if_small(pairs), "source").groupBy("doc_id").agg(F.collect_list("held").alias("held"))
               .select(F.col("doc_id").alias("id"), F.struct("held").alias("found")))
    others = [c for c in docs.columns if c != "lines_removed"]
    rows = docs.select(F.struct(*others).alias("row")).join(sources, F.col("row.doc_id") == F.col("id"), "left")
    clean = F.arrow_udf(_cleaner(least_words), "struct<text: string, lines: int>").asNondeterministic()
    found = clean(F.when(F.col("found").isNotNull(), F.col("row.text")), F.col("found.held"))
    return rows.select("row", found.alias("clean")).select(
        *[F.coalesce("clean.text", "row.text").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in others],
        F.coalesce("clean.lines", F.lit(0)).alias("lines_removed"))
