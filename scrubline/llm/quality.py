"""Text quality from rules that may disagree.

Each rule votes for or against a text or abstains.  Expectation maximization
estimates how often every rule is right from how the rules agree with each
other, without labels, and a text is kept if it is probably good.  Only the
counts of vote patterns reach the driver: at most 3 to the power of the number
of rules.  All row work is built-in column expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.runtime import materialize

WINDOW = 8
#: A text is kept from this probability of being good on.
LEAST_QUALITY = 0.8
#: Rules by name: a ratio or count x, when it speaks against a text, and when
#: for it.  An ordinary length or the absence of repeats says nothing good.
RULES = {
    "length": ("n_words", "x < 20", "false"),
    "word_length": ("word_chars / n_words", "x < 2 or x > 12", "false"),
    "symbols": ("n_symbols / n_words", "x > 0.1", "x <= 0.01"),
    "repeated_lines": ("n_dup_lines / n_lines", "x > 0.3", "false"),
    "repeated_words": ("n_repeat_words / n_words", "x > 0.2", "false"),
    "sentence_ends": ("n_ended_lines / n_lines", "x < 0.5", "x >= 0.9"),
    "letters": ("n_letters / word_chars", "x < 0.85", "x >= 0.92"),
}


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of ``WINDOW`` words found at least twice."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = _let(ordered, lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: (
            F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))
        )), lambda x: x["i"])))
        return _let(places, lambda p: _total(F.transform(p, lambda x, i: F.coalesce(
            F.least(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)).cast("long"))))

    hashes = _let(words, lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1),
                                               lambda i: F.xxhash64(F.slice(w, i, WINDOW))))
    found = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) >= WINDOW, found).otherwise(0).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts that the rules read, for doc_id and text; null text has none."""
    text, space = F.coalesce("text", F.lit("")), " \t\n\x0b\f\r"
    trimmed = F.btrim(text, F.lit(space))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(space)) != "")
    counts = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    by_line = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(x, lambda y: F.btrim(y, F.lit(space)).rlike(r"[.!?:;…。！？]['\"”»)]*\z"))).cast("long").alias("n_ended_lines")))
    length = F.length(text).cast("long")
    return docs.select(
        "doc_id", counts.alias("_w"), by_line.alias("_l"),
        F.length(F.translate(text, space, "")).cast("long").alias("word_chars"),
        (length - F.length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{L}+", "")).cast("long").alias("n_letters"),
    ).select("doc_id", "_w.*", "_l.*", "word_chars", "n_symbols", "n_letters")


def rule_votes() -> list[Column]:
    """1 for good, -1 for bad, 0 for abstaining; a ratio without a base abstains."""
    out = []
    for name, (value, bad, good) in RULES.items():
        value = "(" + " / ".join(["double({})".format(p) if i == 0 else f"nullif({p}, 0)"
                                  for i, p in enumerate(value.split(" / "))]) + ")"
        test = lambda rule: re.sub(r"\bx\b", value, rule)
        out.append(F.expr(f"case when {test(bad)} then -1 when {test(good)} then 1 else 0 end").alias(name))
    return out


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[float]]:
    """Share of good texts and accuracy of each rule, by expectation maximization.

    Rules count as better than chance, which settles which side is good."""
    share, accuracy = 0.8, [0.8] * len(RULES)
    for _ in range(rounds):
        good_total = total = 0.0
        right, cast = [1.6] * len(accuracy), [2.0] * len(accuracy)
        for votes, count in patterns:
            good = 1 / (1 + math.exp(-log_odds(votes, share, accuracy)))
            good_total, total = good_total + count * good, total + count
            for r, vote in enumerate(votes):
                if vote:
                    cast[r] += count
                    right[r] += count * (good if vote > 0 else 1 - good)
        share = min(0.99, max(0.01, (good_total + 1.6) / (total + 2)))
        accuracy = [min(0.98, max(0.55, a / b)) for a, b in zip(right, cast)]
    return share, accuracy


def log_odds(votes, share: float, accuracy: list[float]):
    """Log odds that a text with these votes is good; votes are numbers or columns."""
    return math.log(share / (1 - share)) + sum(v * math.log(a / (1 - a)) for v, a in zip(votes, accuracy))


def assess(docs: DataFrame) -> DataFrame:
    """Statistics, votes' verdict and the two hard limits for each text of
    ``docs`` (doc_id, text; other columns are ignored), one row per input row.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated
    runs.  ``quality``: probability that the text is good.  ``kept``: quality
    of at least ``LEAST_QUALITY`` and no base failure.  Texts without words fail."""
    counted = materialize(text_statistics(docs), "quality-statistics")
    names = list(RULES)
    patterns = counted.select(*rule_votes()).groupBy(*names).count().orderBy(*names).collect()
    share, accuracy = estimate_accuracies([(tuple(r[n] for n in names), r["count"]) for r in patterns])
    odds = log_odds([F.col(f"_votes.{n}") for n in names], share, accuracy)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (counted.withColumn("_votes", F.struct(*rule_votes())).withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= LEAST_QUALITY)).drop("_votes"))
