"""Compressed token files: the ids of a whole corpus, in document order.

All files share one frequency table, counted over the whole corpus, for a
static range asymmetric numeral system (rANS).  Ids are coded in blocks that
need no other block, with many interleaved states that advance together in
numpy.  A block is a row of a Parquet table: it starts with its own states and
its place in the corpus (a checkpoint) and carries a checksum, so tasks decode
any blocks in parallel.  Parquet also makes the files readable on any storage
that Spark reaches, and leaves out what a lost task had written.

A folder holds three tables: ``frequencies`` (id, frequency), ``blocks``, and
``parts`` (part, first), the place in the corpus of each part's first id.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.joins import broadcast_if_small
from scrubline.runtime import materialize

#: Frequencies sum to this power of two.
SCALE_BITS = 20
#: Ids per block; a longer document fills several blocks of its own.
BLOCK_IDS = 1 << 19
#: Most states that advance together; each has at least so many ids to code.
STATES, IDS_PER_STATE = 4096, 128
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
BLOCKS = ("part int, first long, document long, cut boolean, n_ids long, doc_ids array<long>, lengths array<long>, "
          "checksum long, states binary, words binary")


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts (all positive) scaled to sum to 2 ** SCALE_BITS, at least 1 each."""
    total = 1 << SCALE_BITS
    if len(counts) > total // 2:
        raise ValueError(f"at most {total // 2} different ids can be coded")
    scaled = np.maximum(1, (counts / counts.sum() * total).astype(np.int64))
    order = np.argsort(-scaled, kind="stable")
    rest = total - int(scaled.sum())
    if rest > 0:
        scaled[order[0]] += rest
    for i in order:
        if rest >= 0:
            break
        less = min(-rest, int(scaled[i]) // 2)
        scaled[i] -= less
        rest += less
    return scaled


class Coder:
    """Codes arrays of ids with one frequency table (sorted ids, frequencies)."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self.ids = ids.astype("<u4")
        self.size = frequencies.astype(np.uint64)
        self.start = np.cumsum(self.size) - self.size
        self.symbol = np.repeat(np.arange(len(ids), dtype=np.int32), frequencies)
        self.number = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.number[ids] = np.arange(len(ids))

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final states, and the 32-bit words that the states gave off, in reading order."""
        lanes = max(1, min(STATES, len(ids) // IDS_PER_STATE))
        symbols = np.full((-(-len(ids) // lanes), lanes), int(self.size.argmax()))
        symbols.reshape(-1)[:len(ids)] = self.number[ids]
        size, start = self.size[symbols], self.start[symbols]
        state = np.full(lanes, _LOW)
        words, given = np.zeros(symbols.shape, "<u4"), np.zeros(symbols.shape, bool)
        for step in range(len(symbols) - 1, -1, -1):
            own = size[step]
            full = state >= own << np.uint64(63 - SCALE_BITS)
            words[step], given[step] = state & np.uint64(0xFFFFFFFF), full
            state = np.where(full, state >> _WORD, state)
            times = state // own
            state = (times << np.uint64(SCALE_BITS)) + (state - times * own) + start[step]
        return state, words[given]

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids that ``encode`` was given."""
        state, at = states.copy(), 0
        symbols = np.zeros((-(-count // len(state)), len(state)), np.int64)
        for step in range(len(symbols)):
            slot = state & np.uint64((1 << SCALE_BITS) - 1)
            own = symbols[step] = self.symbol[slot.astype(np.int64)]
            state = self.size[own] * (state >> np.uint64(SCALE_BITS)) + slot - self.start[own]
            low = np.flatnonzero(state < _LOW)
            state[low] = state[low] << _WORD | words[at:at + len(low)]
            at += len(low)
        return self.ids[symbols.reshape(-1)[:count]]


def _placed(encode: Callable | None):
    """Adds to each document its part (the task) and the number of ids before it
    there, and stores the lowest bytes of all its ids, then the next ones, and so
    on: the upper ones are mostly zeros, which compress to nothing."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        for batch in encode(batches) if encode else batches:
            rows = []
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids = np.frombuffer(value.as_buffer() or b"", np.uint8).reshape(-1, 4)
                if len(ids):
                    rows.append((doc_id, part, first, ids.T.tobytes()))
                    first += len(ids)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.binary()))], ["doc_id", "part", "first", "planes"])
    return place


def _from_planes(value: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(value.as_buffer(), np.uint8).reshape(4, -1).T).view("<u4")[:, 0]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            own = np.bincount(np.concatenate([_from_planes(value) for value in batch.column("planes").slice(at, 500)]))
            if len(own) > len(total):
                own, total = total, own
            total[:len(own)] += own
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])


Document = tuple[int, int, int, np.ndarray]  # doc_id, part, first, ids


def _blocks(documents: Iterator[Document]) -> Iterator[tuple[int | None, list[Document]]]:
    """Groups of documents that follow each other and fit a block, and each piece
    of a longer document with the place in it where the piece starts."""
    held, size = [], 0
    for doc_id, part, first, ids in documents:
        if held and (size + len(ids) > BLOCK_IDS or (part, first) != (held[0][1], held[0][2] + size)):
            yield None, held
            held, size = [], 0
        if len(ids) > BLOCK_IDS:
            for at in range(0, len(ids), BLOCK_IDS):
                yield at, [(doc_id, part, first + at, ids[at:at + BLOCK_IDS])]
        else:
            held.append((doc_id, part, first, ids))
            size += len(ids)
    if held:
        yield None, held


def _encoder(coder: Coder):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = ((*row, _from_planes(value)) for batch in batches for *row, value in zip(
            *(batch.column(c).to_pylist() for c in ("doc_id", "part", "first")), batch.column("planes")))
        for at, held in _blocks(documents):
            _, part, first, _ = held[0]
            ids = np.concatenate([x for *_, x in held])
            states, words = coder.encode(ids)
            yield pa.RecordBatch.from_pylist([{
                "part": part, "first": first, "document": first - (at or 0), "cut": at is not None, "n_ids": len(ids),
                "doc_ids": [i for i, *_ in held], "lengths": [len(x) for *_, x in held], "checksum": zlib.crc32(ids.tobytes()),
                "states": states.tobytes(), "words": words.tobytes()}], _ARROW)
    return encode


_ARROW = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("document", pa.int64()), ("cut", pa.bool_()),
                    ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("checksum", pa.int64()), ("states", pa.binary()), ("words", pa.binary())])


def _coder(spark: SparkSession, folder: str) -> Coder:
    rows = spark.read.parquet(f"{folder}/frequencies").orderBy("id").toPandas()
    return Coder(rows["id"].to_numpy(np.int64), rows["frequency"].to_numpy(np.int64))


def write_tokens(docs: DataFrame, folder: str, encode: Callable | None = None) -> None:
    """Write the ids of ``docs`` (doc_id, ids: little-endian unsigned 32-bit
    integers as binary) to a new ``folder``, in ascending order of doc_id.

    With ``encode``, ``docs`` has doc_id and text; the function turns Arrow batches
    of these into batches with doc_id and ids, one row per document.
    Rows without doc_id come first; repeated rows are documents of their own; rows without
    ids (null or empty) are left out.  An empty table gives empty files."""
    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text" if encode else "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    planes = materialize(ordered.mapInArrow(_placed(encode), "doc_id long, part int, first long, planes binary"), "token-ids")
    # One row per id of the vocabulary.
    counts = (planes.select("planes").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
              .orderBy("id").toPandas())
    spark.createDataFrame(
        [(int(i), int(f)) for i, f in zip(counts["id"], scaled_frequencies(counts["n"].to_numpy()) if len(counts) else [])],
        "id long, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")
    planes.mapInArrow(_encoder(_coder(spark, folder)), BLOCKS).write.parquet(f"{folder}/blocks")
    # One row per task that put documents in order.
    sizes = (spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n"))
             .orderBy("part").toPandas())
    firsts = (sizes["n"].cumsum() - sizes["n"]).tolist()
    spark.createDataFrame(list(zip(sizes["part"].tolist(), firsts)), "part int, first long").coalesce(1).write.parquet(
        f"{folder}/parts")


def _decoder(coder: Coder):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = coder.decode(*(np.frombuffer(row[c].as_buffer(), t) for c, t in (("states", "<u8"), ("words", "<u4"))),
                                   row["n_ids"].as_py())
                if zlib.crc32(ids.tobytes()) != row["checksum"].as_py():
                    raise ValueError(f"damaged block at id {row['first'].as_py()}")
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32).tobytes())
                starts = row["first"].as_py() + ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(starts), pa.array(np.full(len(ends), row["document"].as_py())),
                     pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids.tobytes())])],
                    ["doc_id", "start", "document", "ids"])
    return decode


def read_tokens(spark: SparkSession, folder: str, low: int = 0, high: int | None = None) -> DataFrame:
    """Documents from files of ``write_tokens``: doc_id, start (the number of ids
    before it in the corpus) and ids.

    With ``low`` and ``high``, only documents that start at ``low`` or later and
    before ``high``; blocks without such documents are not decoded.  A damaged
    block raises an error."""
    parts = spark.read.parquet(f"{folder}/parts").withColumnRenamed("first", "before")
    blocks = spark.read.parquet(f"{folder}/blocks").join(broadcast_if_small(parts), "part")
    blocks = blocks.withColumn("first", F.col("first") + F.col("before")).withColumn(
        "document", F.col("document") + F.col("before")).drop("before")
    inside = F.lit(True) if high is None else F.col("document") < high
    blocks = blocks.where(inside & (F.col("first") + F.col("n_ids") > low))
    decode, schema = _decoder(_coder(spark, folder)), "doc_id long, start long, document long, ids binary"
    whole = blocks.where("not cut").mapInArrow(decode, schema).select("doc_id", "start", "ids")
    pieces = F.sort_array(F.collect_list(F.struct("start", "ids")))
    joined = blocks.where("cut").mapInArrow(decode, schema).groupBy("doc_id", "document").agg(pieces.alias("p")).select(
        "doc_id", F.col("document").alias("start"),
        F.aggregate("p", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids"))
    inside = F.lit(True) if high is None else F.col("start") < high
    return whole.union(joined).where(inside & (F.col("start") >= low))
