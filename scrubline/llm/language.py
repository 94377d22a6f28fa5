"""Language identification by prediction with partial matching.

Each language has a context tree: how often each byte followed the one to
four bytes before it.  A text's code length under a language is the sum, over
its bytes, of the cost of the byte in the longest context that knows it, plus
the cost of escaping from the longer ones.  The language with the shortest
code wins.  The statistics are fixed after training, so equal texts always get
equal answers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.llm import ragged

ORDER = 4
UNKNOWN = "und"
#: Most documents of a language that its context tree is trained on.
TRAINING_DOCS = 250


class _Table:
    """Maps 64-bit keys to rows by open addressing, many keys at a time."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(4 * len(keys) + 1))))
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.rows = np.full(1 << self.bits, -1, np.int32)
        waiting, slot = np.arange(len(keys)), self._slot(keys)
        while len(waiting):
            free = self.rows[slot] < 0
            taken, winner = np.unique(slot[free], return_index=True)
            chosen = np.flatnonzero(free)[winner]
            self.rows[taken], self.keys[taken] = waiting[chosen], keys[waiting[chosen]]
            rest = np.ones(len(waiting), bool)
            rest[chosen] = False
            waiting, slot = waiting[rest], (slot[rest] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 for unknown keys."""
        slot = self._slot(keys)
        rows = self.rows[slot]
        other = np.flatnonzero((rows >= 0) & (self.keys[slot] != keys))
        slot = slot[other]
        while len(other):
            slot = (slot + 1) & ((1 << self.bits) - 1)
            rows[other] = self.rows[slot]
            again = (rows[other] >= 0) & (self.keys[slot] != keys[other])
            other, slot = other[again], slot[again]
        return rows


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it, the byte itself lowest;
    before a text's start stand zeros."""
    wide = data.astype(np.uint64)
    grams = wide.copy()
    since = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, ORDER + 1):
        grams[back:] |= np.where(since[back:] >= back, wide[:-back] << np.uint64(8 * back), np.uint64(0))
    return grams


class ContextTrees:
    """Code lengths in bits of bytes in context, for several languages."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        columns = [ragged.utf8(pa.array(texts[name], pa.string())) for name in self.languages]
        grams = [_grams(*column) for column in columns]
        self.levels = []
        for order in range(ORDER + 1 if texts else 0):
            mask = np.uint64((1 << 8 * (order + 1)) - 1)
            own = [np.unique(g & mask, return_counts=True) for g in grams]
            keys = np.unique(np.concatenate([k for k, _ in own]))
            contexts = np.unique(keys >> np.uint64(8))
            counts = np.zeros((len(keys), len(own)))
            for i, (k, n) in enumerate(own):
                counts[np.searchsorted(keys, k), i] = n
            parent = np.searchsorted(contexts, keys >> np.uint64(8))
            total, kinds = np.zeros((2, len(contexts), len(own)))
            np.add.at(total, parent, counts)
            np.add.at(kinds, parent, counts > 0)
            weight = np.maximum(total + kinds, 1)
            escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / weight), 0.0)
            shorter = self._cost(keys & (mask >> np.uint64(8)) if order else None, len(keys), order - 1)
            cost = np.where(counts > 0, -np.log2(np.maximum(counts, 1) / weight[parent]), escape[parent] + shorter)
            self.levels.append((_Table(keys), cost, _Table(contexts), escape))

    def _cost(self, keys: np.ndarray | None, size: int, order: int) -> np.ndarray:
        """Cost of each byte per language, starting at contexts of ``order`` bytes."""
        if order < 0:
            return np.full((size, len(self.languages)), 8.0)
        table, cost, contexts, escape = self.levels[order]
        row = table.find(keys)
        out = cost[row]
        lost = np.flatnonzero(row < 0)
        if len(lost):
            context = contexts.find(keys[lost] >> np.uint64(8))
            shorter = keys[lost] & np.uint64((1 << 8 * order) - 1) if order else None
            out[lost] = np.where(context[:, None] >= 0, escape[context], 0.0) + self._cost(shorter, len(lost), order - 1)
        return out

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits per text and language."""
        sums = np.zeros((len(data) + 1, len(self.languages)))
        np.cumsum(self._cost(_grams(data, offsets), len(data), ORDER), axis=0, out=sums[1:])
        return sums[offsets[1:]] - sums[offsets[:-1]]


def train(docs: DataFrame, per_language: int = TRAINING_DOCS) -> ContextTrees:
    """Context trees from ``docs`` (doc_id, text, lang).

    Each language learns from at most ``per_language`` documents, chosen by a
    hash of doc_id; rows without text or lang are left out."""
    known = docs.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("doc_id", "lang").withColumn("nth", F.row_number().over(order))
              .where(F.col("nth") <= per_language).select("doc_id", "lang").distinct())
    texts: dict[str, list[str]] = {}
    for row in known.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return ContextTrees({name: sorted(own) for name, own in texts.items()})


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the winner's share of
    probability) to ``docs``, replacing columns of these names.

    Null texts and texts without a letter get 'und' and 0, as all texts do
    when nothing was learned.  Ties go to the first language by name."""
    names = np.array([*trees.languages, UNKNOWN], dtype=object)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(text: pa.Array) -> pa.Array:
        best, share = [], []
        for data, offsets in ragged.text_slices(text):
            bits = trees.code_lengths(data, offsets)
            best.append(bits.argmin(axis=1))
            share.append(1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1))
        none = np.zeros(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(names[np.concatenate([none, *best])], pa.string()),
                                           pa.array(np.concatenate([none, *share]).astype(float))], ["lang", "score"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(trees.languages))
    out = docs.withColumn("_found", predict.asNondeterministic()("text") if trees.languages else F.lit(None).cast(
        "struct<lang: string, score: double>"))
    return (out.withColumn("lang_pred", F.when(readable, F.col("_found.lang")).otherwise(UNKNOWN))
            .withColumn("score", F.when(readable, F.col("_found.score")).otherwise(0.0)).drop("_found"))
