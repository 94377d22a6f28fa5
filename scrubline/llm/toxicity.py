"""A toxicity classifier learned from confirmed toxic texts and unlabelled ones.

Reliable labels exist only for toxic texts; all else is unlabelled and holds
some toxic texts too.  The risk of a linear classifier is therefore estimated
from these two groups and the class prior: the loss on unlabelled texts, less
the share that the toxic ones among them cause.  That difference estimates a
loss and cannot be below zero; where it falls below, the classifier has begun
to overfit, and the step goes the other way (non-negative correction).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm import ragged
from scrubline.runtime import materialize

FEATURE_BITS = 20
#: Most confirmed toxic and most unlabelled texts that training reads.
TOXIC_TEXTS, UNLABELLED_TEXTS = 4000, 12000
#: Training keeps features that at least so many texts hold and whose shares
#: in toxic and unlabelled texts differ by so many standard errors.
LEAST_TEXTS, LEAST_DIFFERENCE = 5, 3.0
#: Word beginnings of these lengths in bytes are features beside whole words.
BEGINNINGS = (4, 5, 6, 7, 8, 9, 10, 12)
THRESHOLD = 0.7

#: Bytes of words: ASCII letters and all bytes of other characters.
IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words (letters only, A-Z lower-cased) and of the
    beginnings of longer words, and the rows they stand in."""
    data = ragged.LOWER[data]
    starts, ends, at = ragged.runs(IS_LETTER[data], offsets)
    rows = np.repeat(np.arange(len(at) - 1), np.diff(at))
    hashes, where = [ragged.hash_spans(data, starts, ends)], [rows]
    for size in BEGINNINGS:
        longer = ends - starts > size
        starts, ends, rows = starts[longer], ends[longer], rows[longer]
        hashes.append(~ragged.hash_spans(data, starts, starts + size))
        where.append(rows)
    return (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(where)


def _distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(rows << FEATURE_BITS | features)
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


class ToxicityModel:
    """Weights of words; a text's score depends on which words occur in it."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights.astype(np.float32), bias

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        column = np.full(1 << FEATURE_BITS, -1, np.int32)
        column[self.features] = np.arange(len(self.features))
        found, rows = words_of(data, offsets)
        known = column[found] >= 0
        rows, found = _distinct(rows[known], found[known])
        margin = self.bias + np.bincount(rows, self.weights[column[found]], len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, features: np.ndarray,
        steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Minimize the non-negative positive-unlabelled risk with logistic loss.

    Each text is given as the distinct places in ``features`` of its words;
    ``prior`` is the share of toxic texts among the unlabelled ones."""
    if not toxic or not unlabelled:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(1e-3)))
    prior = float(np.clip(prior, 1e-3, 0.999))
    texts = [*toxic, *unlabelled]
    cols = np.concatenate(texts)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    n_p, n_u = len(toxic), len(unlabelled)
    positive = np.arange(len(texts)) < n_p
    weights, bias = np.zeros(len(features)), float(np.log(prior / (1 - prior)))
    first, second = np.zeros((2, len(features) + 1))
    for step in range(1, steps + 1):
        margin = bias + np.bincount(rows, weights[cols], len(texts))
        chance = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        as_clean = np.logaddexp(0, margin)  # loss when the text is taken as clean
        clean_risk = as_clean[~positive].mean() - prior * as_clean[positive].mean()
        clean_slope = np.where(positive, -prior / n_p, 1 / n_u) * chance
        toxic_slope = np.where(positive, prior / n_p * (chance - 1), 0.0)
        slope = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(cols, slope[rows], len(features)) + decay * weights, slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return ToxicityModel(features, weights, bias)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and how many unlabelled texts of the task each feature occurs."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for part, data, offsets in ragged.slices(batches):
        toxic = part.column("toxic").to_numpy()
        rows, found = _distinct(*words_of(data, offsets)[::-1])
        for group in (0, 1):
            counts[group] += np.bincount(found[toxic[rows] == group], minlength=1 << FEATURE_BITS)
    seen = np.flatnonzero(counts.any(axis=0))
    for at in range(0, len(seen), 100_000):
        own = seen[at:at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(counts[1, own]), pa.array(counts[0, own])],
                                         ["feature", "toxic", "unlabelled"])


def _places_in(features: np.ndarray):
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = np.full(1 << FEATURE_BITS, -1, np.int32)
        column[features] = np.arange(len(features))
        for part, data, offsets in ragged.slices(batches):
            found, rows = words_of(data, offsets)
            known = column[found] >= 0
            rows, found = _distinct(rows[known], found[known])
            ends = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), pa.ListArray.from_arrays(pa.array(ends), pa.array(column[found]))],
                ["toxic", "words"])
    return places


def train(docs: DataFrame, labels: DataFrame, toxic_texts: int = TOXIC_TEXTS,
          unlabelled_texts: int = UNLABELLED_TEXTS) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Confirmed toxic texts and unlabelled texts are bounded samples by a hash
    of doc_id.  The unlabelled ones are drawn from all labelled rows without
    looking at the label, so the prior is the toxic share of these rows."""
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    confirmed = labels.where("toxic = 1").orderBy(F.xxhash64("doc_id", F.lit(1))).limit(toxic_texts)
    others = (labels.orderBy(F.xxhash64("doc_id", F.lit(2))).limit(unlabelled_texts)
              .withColumn("toxic", F.lit(0)))
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(confirmed.union(others)), "doc_id")
                         .select("toxic", "text"), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_p, n_u = sizes.get(1, 0), sizes.get(0, 0)
    if not n_p or not n_u:
        return fit([], [], prior, np.zeros(0, np.int64))
    seen, share = F.col("toxic") + F.col("unlabelled"), (F.col("toxic") + F.col("unlabelled")) / (n_p + n_u)
    difference = F.abs(F.col("toxic") / n_p - F.col("unlabelled") / n_u)
    chosen = (sample.mapInArrow(_count_features, "feature long, toxic long, unlabelled long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled"))
              .where((seen >= min(LEAST_TEXTS, n_p))
                     & (difference >= LEAST_DIFFERENCE * F.sqrt(share * (1 - share) * (1 / n_p + 1 / n_u))))
              .select("feature").toPandas()["feature"])
    features = np.sort(chosen.to_numpy(np.int64))
    rows = sample.mapInArrow(_places_in(features), "toxic int, words array<int>").toPandas()
    words = {k: sorted((np.asarray(w, np.int64) for w in own), key=lambda w: w.tobytes())
             for k, own in rows.groupby("toxic")["words"]}
    return fit(words.get(1, []), words.get(0, []), prior, features)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from
    ``threshold`` on) to ``docs``, replacing columns of these names.  Null,
    empty and wordless texts get the score of a text without known words."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(*part) for part in ragged.text_slices(text))]))

    return (docs.withColumn("score", score.asNondeterministic()("text"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
