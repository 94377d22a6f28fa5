"""Encode and decode text with a SentencePiece vocabulary, many words at a time.

Texts are cut into words, and the distinct words of a batch are encoded
together: words of equal length advance by one character at a time, the hashes
of the substrings that start there are looked up among the sorted hashes of the
pieces until no piece begins so, and the best last piece is stored as a back pointer.

Vocabularies made by byte-pair merging need one more condition.  A sequence of
pieces is what merging gives exactly if merging would leave each two neighbours
apart, and just one sequence meets this.  Such neighbours count as possible,
all others as impossible, so the same search gives the library's own result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm import ragged

SPACE = "▁"
#: Distinct words a Python worker remembers between batches.
REMEMBERED = 500_000
#: Texts whose new words are encoded together, in bytes (one text at least).
BYTES_AT_ONCE = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NONE = -1
#: What a lookup gives for a text that is no piece, but with which pieces begin.
_BEGINNING = -2
#: Words that this process has encoded, by vocabulary; tasks of one worker share them.
_process_words: dict[bytes, dict[str, bytes]] = {}
#: Likewise the verdicts on pairs of neighbouring pieces: twice the pair's number plus the verdict.
_process_pairs: dict[bytes, np.ndarray] = {}
_SLOT_BITS = 19
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_LETTER_MARK = re.compile(r"(?<=[A-Za-zÀ-ÖØ-öø-ɏ])(?=[.,])")


def _slot(spread: np.ndarray) -> np.ndarray:
    return (spread >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _hash(text: str) -> int:
    value = 0
    for c in text:
        value = (value * int(_BASE) + ord(c) + 1) % (1 << 64)
    return value


def _merge(word: str, rank: dict[str, int]) -> list[tuple[str, str | None, str | None]]:
    """Plain merging of one word: the parts left, each with its last two halves."""
    parts: list[tuple[str, str | None, str | None]] = [(c, None, None) for c in word]
    while len(parts) > 1:
        options = [(rank.get(a[0] + b[0], len(rank)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        best, i = min(options)
        if best == len(rank):
            break
        parts[i:i + 2] = [(parts[i][0] + parts[i + 1][0], parts[i][0], parts[i + 1][0])]
    return parts


@dataclass
class Vocabulary:
    """Pieces with the tables that the search needs; built once from a model file."""

    pieces: list[str]
    bytes_at: int
    unknown: int
    keys: np.ndarray
    ids: np.ndarray
    rank: np.ndarray
    halves: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    space_runs: dict[int, int]
    space_mark: int
    remembered: dict[str, bytes] = field(default_factory=dict)
    spelled: np.ndarray = field(init=False)
    mark_after_letter: bool = field(init=False)

    def __post_init__(self):
        self.mark_after_letter = any(_LETTER_MARK.search(p) for p in self.pieces)
        self.spelled = np.array([p.encode() for p in self.pieces], object)
        self.spelled[self.bytes_at:self.bytes_at + 256] = [bytes([b]) for b in range(256)]

    @cached_property
    def first(self) -> np.ndarray:
        """Where each slot's keys begin among the sorted ones.  Made where it is
        needed, as are the verdicts, so that neither travels with the tasks."""
        return np.searchsorted(_slot(self.keys), np.arange((1 << _SLOT_BITS) + 1)).astype(np.int32)

    @cached_property
    def judged(self) -> np.ndarray:
        """Verdicts on pairs of pieces, by slot; shared by the tasks of a process."""
        return _process_pairs.setdefault(self.keys.tobytes(), np.full(1 << _SLOT_BITS, -1))

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a byte-pair model with byte fallback, identity normalization
        and pieces that hold a space mark at their start only."""
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        runs = {len(pieces[i]): i for i in plain if pieces[i].strip(SPACE) == "" and len(pieces[i]) > 1}
        if any(SPACE in pieces[i].lstrip(SPACE) for i in plain):
            raise ValueError("pieces across word ends are not supported")
        if any("\n" in pieces[i] for i in plain):
            raise ValueError("pieces with line ends are not supported")
        words = [i for i in plain if i not in runs.values()]
        order = sorted((i for i in words if len(pieces[i]) > 1), key=lambda i: -model.get_score(i))
        by_text = {pieces[i]: n for n, i in enumerate(order)}
        number = {pieces[i]: i for i in words}
        rank, halves = np.full(size + 1, -1), np.full((size + 1, 2), _NONE)
        usable = []
        for i in words:
            parts = _merge(pieces[i], by_text)
            if len(parts) == 1:
                usable.append(i)
                if parts[0][1] is not None:
                    rank[i] = by_text[pieces[i]]
                    halves[i] = [number.get(h, size) for h in parts[0][1:]]
        hashes, lengths = np.zeros(size + 1, np.uint64), np.ones(size + 1, np.int64)
        for i in words:
            lengths[i] = len(pieces[i])
            hashes[i] = _hash(pieces[i])
        found = {pieces[i][:n]: _BEGINNING for i in usable for n in range(1, len(pieces[i]))} | {pieces[i]: i for i in usable}
        keys = np.array([_hash(text) for text in found], np.uint64) * _SPREAD
        sort = np.argsort(keys)
        return cls(pieces, next(i for i in range(size) if model.is_byte(i)), size, keys[sort], np.array(list(found.values()))[sort],
                   rank, halves, hashes, lengths, runs, number[SPACE])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Pieces with these hashes, or -2 for the beginning of a piece, else -1."""
        spread = hashes * _SPREAD
        slots = _slot(spread)
        at, end = self.first[slots], self.first[slots + 1]
        out, left = np.full(len(hashes), _NONE), np.flatnonzero(at < end)
        while len(left):
            place = at[left]
            same = self.keys[place] == spread[left]
            out[left[same]] = self.ids[place[same]]
            left = left[~same]
            at[left] += 1
            left = left[at[left] < end[left]]
        return out

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbouring pieces apart."""
        pairs = left * (len(self.rank) + 1) + right
        slots = _slot(pairs.astype(np.uint64) * _SPREAD)
        known = self.judged[slots]
        new = np.flatnonzero(known >> 1 != pairs)
        if len(new):
            fresh, back = np.unique(pairs[new], return_inverse=True)
            known[new] = (2 * fresh + self._judge(fresh))[back]
            self.judged[slots[new]] = known[new]
        return (known & 1).astype(bool)

    def _judge(self, pairs: np.ndarray) -> np.ndarray:
        """``stay_apart`` for numbered pairs.

        Undoes the merges of both pieces from the latest on; the parts that then
        touch would have merged if their union comes before the merge undone."""
        a, b = np.divmod(pairs, len(self.rank) + 1)
        apart = np.ones(len(pairs), bool)
        limit = np.full(len(pairs), np.iinfo(np.int64).max)
        open_ = np.arange(len(pairs))[(a != self.unknown) & (b != self.unknown)]
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.lengths.max(), _BASE)]))
        while len(open_):
            x, y = a[open_], b[open_]
            union = self.find(self.hashes[x] * powers[self.lengths[y]] + self.hashes[y])
            merged = (union >= 0) & (2 * self.rank[union] < limit[open_])
            apart[open_[merged]] = False
            open_ = open_[~merged & (np.maximum(self.rank[x], self.rank[y]) >= 0)]
            x, y = a[open_], b[open_]
            first = self.rank[x] > self.rank[y]
            limit[open_] = np.where(first, 2 * self.rank[x], 2 * self.rank[y] + 1)
            a[open_] = np.where(first, self.halves[x, 1], x)
            b[open_] = np.where(first, y, self.halves[y, 0])
            open_ = open_[(a[open_] != self.unknown) & (b[open_] != self.unknown)]
        return apart

    def _encode_equal(self, words: list[str]) -> list[bytes]:
        """Piece ids, as 32-bit integers, of words of one length."""
        size = len(words[0])
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), size)
        chars = np.ascontiguousarray(chars.T).astype(np.uint64) + np.uint64(1)
        last, longest = np.full((size + 1, len(words)), _NONE), int(self.lengths.max())
        for start in range(size):
            rows, sums = np.arange(len(words)), np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(size, start + longest) + 1):
                sums = sums * _BASE + chars[end - 1, rows]
                piece = self.find(sums)
                fits = piece >= 0
                if end - start == 1:
                    fits, found = np.ones(len(rows), bool), np.where(piece < 0, self.unknown, piece)
                else:
                    found = piece
                fits = np.flatnonzero(fits & (last[end, rows] < 0))
                if start and len(fits):
                    fits = fits[self.stay_apart(last[start, rows[fits]], found[fits])]
                last[end, rows[fits]] = found[fits]
                more = piece != _NONE
                rows, sums = rows[more], sums[more]
                if not len(rows):
                    break
        last = last.T
        at, rows = np.full(len(words), size), np.arange(len(words))
        back = np.full((len(words), size), _NONE, np.int32)
        for column in range(size - 1, -1, -1):
            back[rows, column] = last[rows, at]
            at -= self.lengths[last[rows, at]]
            left = at > 0
            at, rows = at[left], rows[left]
        used = back >= 0
        flat, ends = back[used].tobytes(), 4 * np.cumsum(used.sum(axis=1))
        ids = [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
        for row in np.flatnonzero((back == self.unknown).any(axis=1)):
            ids[row] = self._with_bytes(words[row], back[row][used[row]])
        return ids

    def _with_bytes(self, word: str, ids: np.ndarray) -> bytes:
        """Replace unknown characters by their bytes."""
        out, at = [], 0
        for i in ids.tolist():
            out += [self.bytes_at + b for b in word[at].encode("utf-8", "replace")] if i == self.unknown else [i]
            at += int(self.lengths[i])
        return np.array(out, np.int32).tobytes()

    def _runs(self, count: int) -> list[int]:
        """A run of space marks, longest pieces first."""
        out = []
        while count:
            size = max((n for n in self.space_runs if n <= count), default=1)
            out.append(self.space_runs.get(size, self.space_mark))
            count -= size
        return out

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words, each with at most one space mark, at its start."""
        by_size: dict[int, list[str]] = {}
        for word in words:
            by_size.setdefault(len(word), []).append(word)
        for size, own in by_size.items():
            step = max(1, 300_000 // size)
            for at in range(0, len(own), step):
                self.remembered.update(zip(own[at:at + step], self._encode_equal(own[at:at + step])))

    def _words(self, text: str) -> list[str]:
        """Cut a text where no piece can span: before space marks, around line
        ends, and between Latin letters and the stop or comma after them."""
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        if not self.mark_after_letter:
            marked = _LETTER_MARK.sub(" ", marked)
        return marked.replace(SPACE, " " + SPACE).replace("\n", " \n ").split(" ")[1:]

    def _spaced(self, words: list[str]) -> bytes:
        """Ids of a text in which space marks follow each other."""
        out, marks = [], 0
        for word in [*words, ""]:
            if word == SPACE:
                marks += 1
                continue
            ids = self.remembered[word]
            if marks and word[:1] == SPACE and ids[:4] == np.int32(self.space_mark).tobytes():
                marks, ids = marks + 1, ids[4:]
            out += [np.array(self._runs(marks), np.int32).tobytes(), ids]
            marks = 0
        return b"".join(out)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; an empty text has none."""
        split = [self._words(text) for text in texts]
        words = set().union(*split)
        if len(self.remembered) + len(words) > REMEMBERED:
            self.remembered.clear()
        self.remembered[""] = b""
        self._learn(words - self.remembered.keys())
        known = self.remembered.__getitem__
        del words
        return [np.frombuffer(self._spaced(own) if SPACE in own else b"".join(map(known, own)), np.int32) for own in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` was given."""
        return b"".join(self.spelled[ids]).decode("utf-8", "replace").replace(SPACE, " ")[1:]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ``ids`` (array of piece ids) of each row of ``docs`` (doc_id,
    text).  Null and empty texts have no ids."""
    vocabulary = Vocabulary.load(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary.remembered = _process_words.setdefault(vocabulary.keys.tobytes(), {})
        for part, _, _ in ragged.slices(batches, size=BYTES_AT_ONCE):
            ids = vocabulary.encode([text or "" for text in part.column("text").to_pylist()])
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(
                pa.array(offsets), pa.array(np.concatenate(ids)))], ["doc_id", "ids"])
    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with a column ``text`` decoded from ``ids``; null ids give null."""
    vocabulary = Vocabulary.load(model_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([None if i.as_py() is None else vocabulary.decode(i.values.to_numpy(zero_copy_only=False)) for i in ids], pa.string())
    return encoded.withColumn("text", decode.asNondeterministic()("ids"))
