"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for a packing, so the plan
is made from a histogram with at most ``capacity`` rows, whatever the size
of the corpus.  The plan follows the linear grouping scheme: large lengths
are rounded up within groups of about equal cardinality, full configurations
of these few sizes are chosen, actual lengths take the places of the rounded
ones, and the small pieces go best-fit into the room that is left.  Spark then
numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.runtime import materialize

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Plans to choose from: pieces up to this share of a sequence count as small, and
#: so many groups of large lengths; within a group all lengths count as the largest.
SCHEMES = ((8, 256), (4, 1024), (2, 256))
#: Parts into which the pieces of one length are dealt to be numbered.
DEALS = 1024


def added_tokens(tokenizer_file: str) -> dict[str, int]:
    """The tokens that a tokenizer's JSON file adds to its vocabulary, with their ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, added: tuple[tuple[str, int], ...]):
    import tiktoken
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=dict(added))


def token_pieces(docs: DataFrame, rank_file: str, added: dict[str, int], capacity: int = 1024,
                 end_id: int = 2) -> DataFrame:
    """Token ids of each document followed by ``end_id``, cut into pieces.

    Gives doc_id, piece (from 0), start, length and ids (little-endian 32-bit
    unsigned, as binary).  A document of more than ``capacity`` ids is cut
    into full pieces, of which only the first may be shorter.  Null text
    counts as empty.  ``rank_file`` is a byte-pair rank file (base64 token and
    rank per line), read once on the driver.  ``added`` holds tokens outside the
    ranks with their ids; each is one token wherever it stands in a text."""
    return docs.select("doc_id", "text").mapInArrow(
        piece_encoder(rank_file, added, capacity, end_id), "doc_id long, piece int, start long, length long, ids binary")


def piece_encoder(rank_file: str, added: dict[str, int], capacity: int = 1024, end_id: int = 2):
    """The function on Arrow batches of doc_id and text that ``token_pieces`` applies."""
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks, tuple(added.items()))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out: list[tuple] = []
                part = batch.slice(at, 256)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.array([*encoding.encode(text or "", allowed_special="all"), end_id], "<u4")
                    first = (len(ids) - 1) % capacity + 1
                    cuts = [0, *range(first, len(ids) + 1, capacity)]
                    out += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])
    return encode


class _Plan:
    """Places for the pieces of each length, as rows
    (length, first number, bins, copies, first sequence, offset): copy j in
    bin i goes to the piece numbered first + j * bins + i."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.taken = dict(counts), dict.fromkeys(counts, 0)
        self.capacity, self.sequences = capacity, 0
        self.rows: list[tuple[int, int, int, int, int, int]] = []
        self.open: dict[int, list[tuple[int, int]]] = {}  # free room: runs of (first sequence, bins)

    def new(self, bins: int) -> tuple[int, int]:
        self.sequences += bins
        return self.sequences - bins, bins

    def put(self, length: int, run: tuple[int, int], used: int, copies: int = 1) -> None:
        self.rows.append((length, self.taken[length], run[1], copies, run[0], used))
        self.taken[length] += run[1] * copies
        self.left[length] -= run[1] * copies

    def close(self, run: tuple[int, int], used: int) -> None:
        if run[1] and used < self.capacity:
            self.open.setdefault(self.capacity - used, []).append(run)


def _fullest(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """The configuration that holds the largest remaining size and fills a
    sequence best: number of pieces per group."""
    top = next(g for g, n in enumerate(left) if n)
    room = capacity - sizes[top]
    reach, steps = 1, []
    for g, size in enumerate(sizes):
        before = reach
        for _ in range(min(left[g] - (g == top), room // size)):
            reach |= reach << size
        reach &= (1 << room + 1) - 1
        steps.append(before)
    fill, chosen = reach.bit_length() - 1, {top: 1}
    for g in range(len(sizes) - 1, -1, -1):
        while not steps[g] >> fill & 1:
            fill -= sizes[g]
            chosen[g] = chosen.get(g, 0) + 1
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[pd.DataFrame, int]:
    """Places for ``counts[length]`` pieces of each length, and the number of
    sequences: the plan of ``SCHEMES`` that needs fewest."""
    plan = min((_plan_by_groups(counts, capacity, *scheme) for scheme in SCHEMES), key=lambda plan: plan.sequences)
    table = pd.DataFrame(plan.rows, columns=["length", "first", "bins", "copies", "sequence", "offset"])
    return table.sort_values(["length", "first"], ignore_index=True), plan.sequences


def _plan_by_groups(counts: dict[int, int], capacity: int, small_share: int, groups: int) -> _Plan:
    plan = _Plan({n: c for n, c in counts.items() if c}, capacity)
    large = sorted((n for n in plan.left if n * small_share > capacity), reverse=True)
    share = sum(plan.left[n] for n in large) / groups
    members: list[list[int]] = []
    filled = share
    for n in large:
        if filled >= share:
            members.append([])
            filled = 0
        members[-1].append(n)
        filled += plan.left[n]
    sizes, left = [m[0] for m in members], [sum(plan.left[n] for n in m) for m in members]
    while any(left):
        chosen = _fullest(sizes, left, capacity)
        bins = min(left[g] // k for g, k in chosen.items())
        parts = [(plan.new(bins), 0)]
        for g in [g for g, k in chosen.items() for _ in range(k)]:
            placed = []
            for (first, count), used in parts:
                while count:
                    length = next(n for n in members[g] if plan.left[n])
                    run = (first, min(count, plan.left[length]))
                    plan.put(length, run, used)
                    placed.append((run, used + length))
                    first, count = first + run[1], count - run[1]
            parts = placed
            left[g] -= bins
        for run, used in parts:
            plan.close(run, used)
    for length in sorted((n for n in plan.left if n * small_share <= capacity), reverse=True):
        while plan.left[length]:
            room = next((r for r in range(length, capacity) if plan.open.get(r)), capacity)
            copies = min(room // length, plan.left[length])
            first, bins = plan.open[room].pop() if room < capacity else plan.new(-(-plan.left[length] // copies))
            run = (first, min(bins, plan.left[length] // copies))
            used = capacity - room
            plan.put(length, run, used, copies)
            plan.close(run, used + copies * length)
            rest = (first + run[1], bins - run[1])
            if rest[1] and room == capacity:  # the last new sequence, partly filled
                copies = plan.left[length]
                plan.put(length, rest, 0, copies)
                plan.close(rest, copies * length)
            else:
                plan.close(rest, used)
    return plan


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to pieces with doc_id, piece and length.

    No sequence holds more than ``capacity``; offsets in a sequence run
    gapless from 0.  Other columns pass through; columns of these two names are
    replaced.  An empty table stays empty;
    repeated rows are packed as pieces of their own.  Lengths must lie
    between 1 and ``capacity``."""
    dealt = pieces.withColumn("_deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(DEALS)))
    sums = materialize(dealt.groupBy("length", "_deal").agg(F.count("*").alias("n")), "packing-counts")
    counts = {r["length"]: r["n"] for r in sums.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if any(not 1 <= (n or 0) <= capacity for n in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    table, _ = plan_sequences(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        starts = table["length"].to_numpy() * (1 << 48) + table["first"].to_numpy()
        row = np.searchsorted(starts, length.to_numpy() * (1 << 48) + number.to_numpy(), "right") - 1
        at = table.iloc[row].reset_index(drop=True)
        copy, chosen = np.divmod(number.to_numpy() - at["first"].to_numpy(), at["bins"].to_numpy())
        return pd.DataFrame({"sequence_id": at["sequence"].to_numpy() + chosen,
                             "offset": at["offset"].to_numpy() + copy * length.to_numpy()})

    before = sums.withColumn("_before", F.sum("n").over(
        Window.partitionBy("length").orderBy("_deal").rowsBetween(Window.unboundedPreceding, -1))).drop("n")
    own = F.row_number().over(Window.partitionBy("length", "_deal").orderBy("doc_id", "piece")) - 1
    numbered = (dealt.withColumn("_own", own).join(before, ["length", "_deal"])
                .withColumn("_place", place("length", F.col("_own") + F.coalesce("_before", F.lit(0)))))
    return numbered.select(*(c for c in pieces.columns if c not in ("sequence_id", "offset")), "_place.sequence_id", "_place.offset")
