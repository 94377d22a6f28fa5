"""Near-duplicate documents, found with compressed min-hash registers.

Each document's set of five-word runs is summarized by registers that keep,
per hash bucket, only the leading-zero count and a few mantissa bits of the
smallest hash (HyperMinHash).  Registers are grouped into bands; documents
that agree on a whole band are candidates.  A collision-corrected estimate of
the Jaccard similarity sorts out most wrong candidates and the full sets
decide about the rest, so every link in the result is exact.

A pair at similarity 0.75 shares no band with a chance of about 4 in a
million (64 bands of 6 registers).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.llm import ragged
from scrubline.llm.components import connected_components
from scrubline.operators.joins import broadcast_if_small
from scrubline.runtime import materialize

SHINGLE_WORDS = 5
BANDS, ROWS = 64, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
EMPTY = np.uint16(0xFFFF)
#: Marks a register copied from another bucket; the low 15 bits hold the value.
COPIED = np.uint16(0x8000)
#: Chance that two unrelated registers agree: 0.17 per mantissa step.
RANDOM_MATCH = 0.17 / (1 << MANTISSA_BITS)
#: Members of one bucket that are compared with each other in one task.
BLOCK = 1000

_rng = np.random.default_rng(7)
#: For each register, the order in which it looks for a filled register to copy.
_ORDER = np.argsort(_rng.random((REGISTERS, REGISTERS)), axis=1).astype(np.int64)
_RANK = np.argsort(_ORDER, axis=1)
_BAND_FACTORS = _rng.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each row's word runs, letters A-Z lower-cased."""
    data = ragged.LOWER[data]
    starts, ends, word_offsets = ragged.runs(~ragged.IS_SPACE[data], offsets)
    grams, at = ragged.word_ngrams(ragged.hash_spans(data, starts, ends), word_offsets, words)
    sets = []
    for i in range(len(at) - 1):
        own = np.sort(grams[at[i]:at[i + 1]])
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per non-empty set of hashes.

    A bucket's register is the floating-point form (exponent and leading
    mantissa bits) of its smallest hash.  Buckets without a hash copy another
    bucket in a fixed random order, so that small sets compare like large ones."""
    hashes = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    scaled = (hashes >> np.uint64(32)) * np.uint64(REGISTERS)
    bucket = (scaled >> np.uint64(32)).astype(np.int64)
    cell = row * REGISTERS + bucket
    first = np.concatenate([[True], cell[1:] != cell[:-1]])
    least = np.maximum(scaled[first] & np.uint64(0xFFFFFFFF), np.uint64(1)).astype(np.float64)
    short = (least.view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)
    found = np.full(len(sets) * REGISTERS, EMPTY, np.uint16)
    found[cell[first]] = short.astype(np.uint16)
    found = found.reshape(len(sets), REGISTERS)
    full = found.copy()
    rows, cols = np.nonzero(full == EMPTY)
    for attempt in range(REGISTERS):
        if len(rows) == 0 or attempt == 24:
            break
        full[rows, cols] = found[rows, _ORDER[cols, attempt]]
        left = full[rows, cols] == EMPTY
        rows, cols = rows[left], cols[left]
    for r in np.unique(rows):  # the few rows with very few filled buckets
        mine, filled = cols[rows == r], np.flatnonzero(found[r] != EMPTY)
        full[r, mine] = found[r, filled[np.argmin(_RANK[np.ix_(mine, filled)], axis=1)]]
    full[found == EMPTY] |= COPIED
    return full


def band_keys(regs: np.ndarray) -> np.ndarray:
    """One 64-bit key per row and band."""
    parts = (regs & ~COPIED).reshape(len(regs), BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    return ragged.mix((parts * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)
                      + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def estimate(one: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of one sketch to each of many, and the number of
    buckets each estimate rests on.  Counts buckets that hold an own hash in
    either document and corrects for registers that agree by chance."""
    used = ((one & COPIED) == 0) | ((many & COPIED) == 0)
    buckets = used.sum(axis=1)
    equal = ((one == many) & used).sum(axis=1)
    return (equal / buckets - RANDOM_MATCH) / (1 - RANDOM_MATCH), buckets


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in ragged.slices(batches):
        sets = shingle_sets(data, offsets)
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        digests, sketches = [None] * len(sets), [None] * len(sets)
        if len(full):
            regs = registers([sets[i] for i in full])
            for k, i in enumerate(full):
                digests[i] = np.array([sets[i].sum(dtype=np.uint64), np.bitwise_xor.reduce(ragged.mix(sets[i])),
                                       sizes[i]], np.uint64).tobytes()
                sketches[i] = regs[k].tobytes()
        yield pa.RecordBatch.from_arrays(
            [rows.column(rows.schema.get_field_index("doc_id")), pa.array(sizes), pa.array(digests, pa.binary()),
             pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "set_digest", "registers"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            regs = np.stack([np.frombuffer(x, np.uint16) for x in part.column("registers").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part.column("doc_id").to_numpy(), BANDS)),
                 pa.array(np.repeat(part.column("n_shingles").to_numpy(), BANDS)),
                 pa.array(band_keys(regs).ravel())], ["doc_id", "n_shingles", "band"])


def _verifier(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                left, right = (shingle_sets(*ragged.utf8(part.column(c))) for c in ("text_a", "text_b"))
                linked = []
                for x, y in zip(left, right):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return verify


def _confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = pairs.select("a", "b", F.struct("a", "b").alias("pair"))
    wanted = (pairs.select(F.col("a").alias("doc_id"), "pair", F.lit(True).alias("left"))
              .union(pairs.select(F.col("b").alias("doc_id"), "pair", F.lit(False).alias("left"))))
    sides = docs.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id")
    both = sides.groupBy("pair").agg(F.max(F.when(F.col("left"), F.col("text"))).alias("text_a"),
                                     F.max(F.when(~F.col("left"), F.col("text"))).alias("text_b"))
    return both.select("pair.a", "pair.b", "text_a", "text_b").mapInArrow(_verifier(percent), "a long, b long")


def _likely(i: int, others: np.ndarray, sizes: np.ndarray, regs: np.ndarray, threshold: float) -> np.ndarray:
    """Those of ``others`` (numbers of rows) that may be similar enough to row ``i``."""
    j = others[np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i])]
    if len(j) == 0:
        return j
    likely, buckets = estimate(regs[i], regs[j])
    union = (sizes[j] + sizes[i]) / (1 + threshold)  # of a pair right at the threshold
    unseen = 1 - np.minimum(1, buckets / union)
    spread = np.sqrt(threshold * (1 - threshold) * unseen / buckets)
    return j[likely >= threshold - 5 * spread - 2 / buckets]


def _block_links(threshold: float, percent: int | None = None):
    """A function that compares the members of two blocks of a group, one from each.

    Without ``percent``, it links documents of different components that may be
    similar enough; with it, components of which two documents are, by their full
    sets.  Links that close a circle are left out, so there are fewer than rows."""
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        rows = rows.sort_values("doc_id")
        ids, sizes, comps, block = (rows[c].to_numpy() for c in ("doc_id", "n_shingles", "component", "block"))
        regs = np.stack([np.frombuffer(x, np.uint16) for x in rows["registers"]])
        tree = np.arange(len(ids)) if percent is None else np.unique(comps, return_inverse=True)[1]
        sets = percent and shingle_sets(*ragged.utf8(pa.array(rows["text"], pa.large_string())))

        def alike(i: int, j: int) -> bool:
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            return 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common)
        found = []
        for i in np.flatnonzero(block == low):
            others = (block == high) & (comps != comps[i]) & (tree != tree[i])
            if low == high:
                others[:i + 1] = False
            for j in _likely(i, np.flatnonzero(others), sizes, regs, threshold):
                if tree[j] != tree[i] and (percent is None or alike(i, j)):
                    found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                    tree[tree == tree[j]] = tree[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)
    return compare


def _blocks(rows: DataFrame, members: Column) -> DataFrame:
    """Each row once for every pair of blocks (low, high) of its group that its own block is in."""
    blocks = F.ceil(members / BLOCK).cast("int")
    return (rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose five-word runs have a Jaccard similarity of at
    least ``percent`` / 100.

    ``docs`` needs doc_id (long) and text; other columns are ignored.  Gives
    doc_id, n_shingles, component_id (smallest doc_id reachable over links)
    and kept (this row is that document), one row per input row.

    Texts without words (null, empty, blank) have no runs and no links;
    repeated rows fall into one group; rows without a doc_id take no part in
    links and get the component of an equal set if there is one, else null.

    Equal sets are one node from the start.  Within a bucket of a band every
    member is first tested against the smallest id only.  Buckets whose
    members then still belong to different components are compared in blocks,
    first by their registers; the groups of documents that may be linked are
    compared on full sets.  Both steps return only links that join something,
    so a large group of documents just below the threshold gives few rows.
    """
    threshold = percent / 100
    docs = docs.select("doc_id", "text")
    sketches = materialize(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_digest binary, registers binary"), "near-sketches")
    nodes = materialize(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_digest").agg(
        F.min(F.struct("doc_id", "n_shingles", "registers")).alias("n")).select("set_digest", "n.*"), "near-nodes")

    bands = nodes.select("doc_id", "n_shingles", "registers").mapInArrow(
        _bands, "doc_id long, n_shingles long, band long")
    shared = (bands.groupBy("band").agg(F.count("*").alias("members"),
                                        F.min(F.struct("doc_id", "n_shingles")).alias("center"))
              .where("members > 1"))
    members = materialize(bands.join(shared, "band"), "near-buckets")

    fits = (F.least("n_shingles", "center.n_shingles") * 100 >= F.greatest("n_shingles", "center.n_shingles") * percent)
    stars = (members.where((F.col("doc_id") != F.col("center.doc_id")) & fits)
             .select(F.col("center.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = materialize(_confirm(materialize(stars, "near-pairs"), docs, percent), "near-links")
    components = connected_components(links)

    placed = (members.where("members > 2").join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    open_buckets = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    rows = (_blocks(placed.join(open_buckets.select("band"), "band"), F.col("members"))
            .join(nodes.select("doc_id", "registers"), "doc_id")
            .select("band", "low", "high", "block", "doc_id", "n_shingles", "component", "registers"))
    likely = rows.groupBy("band", "low", "high").applyInPandas(_block_links(threshold), "a long, b long").distinct()
    groups = materialize(connected_components(likely).select(F.col("id").alias("doc_id"), F.col("component").alias("likely")),
                         "near-groups")
    # A group of likely links is compared on full sets once, however many buckets it shares.
    sizes = groups.groupBy("likely").agg(F.count("*").alias("members"))
    rows = (groups.join(sizes, "likely").join(nodes.select("doc_id", "n_shingles", "registers"), "doc_id")
            .join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id"))
            .join(docs.dropDuplicates(["doc_id"]), "doc_id"))
    rows = _blocks(rows, F.col("members")).select(
        "likely", "low", "high", "block", "doc_id", "n_shingles", "component", "registers", "text")
    more = rows.groupBy("likely", "low", "high").applyInPandas(_block_links(threshold, percent), "a long, b long")
    links = links.union(materialize(more, "near-links"))
    components = connected_components(links)

    found = (nodes.select("set_digest", F.col("doc_id").alias("node"))
             .join(components.withColumnRenamed("id", "node"), "node", "left")
             .select("set_digest", F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "set_digest").join(found, "set_digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
