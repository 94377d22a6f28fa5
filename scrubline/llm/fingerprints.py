"""Document fingerprints whose distance follows the likeness of the texts.

Every pair of neighbouring words is hashed to 128 bits and votes, with the
length of its first word as weight, for or against each bit; the majority
decides (SimHash).  Two counters share one 64-bit sum, so a document needs 64
sums.  All steps are built-in column expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
WORD_BREAK = r"[\x20\x09-\x0D]+"
_LANES = (1 << 32) + 1


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Fingerprints of ``texts``, one row per combination of ``keys``: the two
    64-bit halves ``high`` and ``low`` and both as hex in ``fingerprint``.

    Equal texts have equal fingerprints.  Null, empty and blank texts get all
    zeros.  Rows with equal keys are fingerprinted as one document."""
    words = F.split(F.expr(f"trim(' \t\n\x0b\f\r', coalesce(`{text}`, ''))"), WORD_BREAK)
    terms = _let(words, lambda w: F.transform(w, lambda x, i: F.struct(
        F.xxhash64(x, F.get(w, i + 1)).alias("h"), F.least(F.length(x), F.lit(8)).cast("long").alias("weight"))))
    votes = (texts.select(*keys, F.explode(terms).alias("t"))
             .select(*keys, F.col("t.h").alias("high"), F.xxhash64("t.h").alias("low"), F.col("t.weight").alias("weight")))
    sums = [F.sum(F.shiftright(half, i).bitwiseAND(F.lit(_LANES)) * F.col("weight")).alias(f"{half}{i}")
            for half in ("high", "low") for i in range(32)]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("total"), *sums)

    def bits(half: str) -> Column:
        lanes = [(i + 32 * upper, F.shiftrightunsigned(f"{half}{i}", 32) if upper
                  else F.col(f"{half}{i}").bitwiseAND(F.lit(0xFFFFFFFF))) for i in range(32) for upper in (0, 1)]
        return reduce(Column.bitwiseOR, [F.when(2 * votes > F.col("total"), F.lit((1 << at) - (1 << 64 if at == 63 else 0)))
                                         .otherwise(F.lit(0)).cast("long") for at, votes in lanes])
    halves = counted.select(*keys, bits("high").alias("high"), bits("low").alias("low"))
    return halves.withColumn("fingerprint", F.lower(F.concat(*(F.lpad(F.hex(h), 16, "0") for h in ("high", "low")))))


def distance(high_a: Column, low_a: Column, high_b: Column, low_b: Column) -> Column:
    """Number of differing bits."""
    return F.bit_count(high_a.bitwiseXOR(high_b)) + F.bit_count(low_a.bitwiseXOR(low_b))


def within_radius(prints: DataFrame, radius: int) -> DataFrame:
    """All pairs (a, b, distance) of different fingerprints at most ``radius``
    bits apart; ``prints`` has doc_id, high and low.

    Each set of equal fingerprints stands as its smallest doc_id.  The bits
    are cut into ``radius`` + 2 blocks; fingerprints within the radius agree on
    two blocks at least, so one table per pair of blocks, keyed by these two,
    finds them all."""
    nodes = prints.where("doc_id is not null").groupBy("high", "low").agg(F.min("doc_id").alias("doc_id"))
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    digits = F.concat(*(F.lpad(F.conv(F.hex(h), 16, 2), 64, "0") for h in ("high", "low")))
    blocks = [F.substring(digits, a + 1, b - a) for a, b in zip(cuts, cuts[1:])]
    tables = F.array(*(F.xxhash64(F.lit(n), x, y) for n, (x, y) in enumerate(combinations(blocks, 2))))
    rows = nodes.select("doc_id", "high", "low", F.explode(tables).alias("key"))
    a, b = rows.alias("a"), rows.alias("b")
    apart = distance(F.col("a.high"), F.col("a.low"), F.col("b.high"), F.col("b.low"))
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.doc_id") < F.col("b.doc_id")) & (apart <= radius))
            .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), apart.alias("distance")).distinct())
