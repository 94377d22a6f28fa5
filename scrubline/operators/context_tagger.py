"""A context-dependent part-of-speech tagger: a bigram hidden Markov model.

It learns from sentences whose words people tagged, and from the part-of-speech
counts of a lexicon.  Transitions P(tag | previous tag) are counted over the
sentences.  A word's tags are those it has there, together with its shares in
the lexicon, which count like a few more occurrences.  Words that neither holds
are judged by their endings, the longest known one first.  Each message is
decoded with the Viterbi algorithm, so a word's tag depends on its neighbours
("to book" vs "the book").

Spark counts; the driver holds tags x tags transitions and a bounded number of
words and endings.  The model travels to the tasks once, inside the pickled
decoding function; decoding runs per Arrow batch with numpy inside a pandas
function.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.functions import patterns as P
from scrubline.operators.joins import broadcast_if_small

#: Words and endings that the model holds, the most frequent first.
MOST_ENTRIES = 100_000
#: A word's shares in the lexicon count like so many tagged occurrences.
LEXICON_WEIGHT = 10
#: Letters of the longest endings.
ENDING = 4
#: Tags that new words take; the others have a fixed set of words.
OPEN_TAGS = (*P.CONTENT_TAGS, "RB")


def viterbi_decoder(tags, log_start, log_trans, log_emit, log_unknown, log_endings=None, chunk: int = 512,
                    slots: int = 200_000):
    """A function [words, ...] -> [tags, ...] (Viterbi, most likely tags).

    Messages are decoded together, about ``slots`` words at a time: all that are
    long enough advance by one position, ``chunk`` messages per numpy step.  Only the
    scores are kept on the way; the best previous tag is looked for on the way back,
    for the tags of the best path alone.  A long message costs the others nothing.
    The returned closure refers to numpy only, so Spark ships it to Python workers
    by value."""
    tag_names = np.array(tags, dtype=object)
    # Emissions are rows of one table: words, endings, and last what nothing tells about.
    table = np.array([*log_emit.values(), *(log_endings or {}).values(), log_unknown])
    known = {word: row for row, word in enumerate(log_emit)}
    endings = {ending: row for row, ending in enumerate(log_endings or {}, len(known))}
    longest_ending = max(map(len, endings), default=0)

    def emission(word):
        word = word.lower()
        if word in known:
            return known[word]
        for size in range(min(longest_ending, len(word)), 0, -1):
            if word[-size:] in endings:
                return endings[word[-size:]]
        return -1

    def advance(score):
        """[previous tag, message] -> [next tag, message]: the best score on the way there."""
        if score.shape[1] < 16:
            return (score[:, None] + log_trans[:, :, None]).max(axis=0)
        best = score[0] + log_trans[0][:, None]
        way = np.empty_like(best)
        for previous in range(1, len(score)):
            np.add(score[previous], log_trans[previous][:, None], out=way)
            np.maximum(best, way, out=best)
        return best

    def decode_chunk(chunk_words):
        lengths = np.array([len(words) for words in chunk_words])
        longest = int(lengths[0])
        starts = np.cumsum(lengths) - lengths
        words = np.array([emission(w) for words in chunk_words for w in words], dtype=np.int64)
        # Longest first, so the messages that reach a position are the first ones.
        reach = np.searchsorted(-lengths, -np.arange(longest))
        score = np.tile(log_start[:, None], len(lengths))
        passed = []
        for i, n in enumerate(reach):
            if i > 0:
                passed.append(score[:, :n].copy())
                for k in range(0, n, chunk):
                    part = slice(k, min(k + chunk, n))
                    score[:, part] = advance(passed[-1][:, part])
            score[:, :n] += table[words[starts[:n] + i]].T
        # Walk back all messages at once, each from its own last position.
        tag = score.argmax(axis=0)
        path = np.empty(len(words), dtype=np.int16)
        for i in range(longest - 1, -1, -1):
            n = reach[i]
            path[starts[:n] + i] = tag[:n]
            if i > 0:
                tag[:n] = (passed[i - 1] + log_trans[:, tag[:n]]).argmax(axis=0)
        return [tag_names[path[s:s + n]].tolist() for s, n in zip(starts, lengths)]

    def decode_many(messages):
        order = sorted(range(len(messages)), key=lambda m: -len(messages[m]))
        result = [None] * len(messages)
        ids, size = [], 0
        for place, m in enumerate(order, 1):
            ids.append(m)
            size += len(messages[m])
            if size >= slots or place == len(order):
                for i, tagged in zip(ids, decode_chunk([messages[i] for i in ids])):
                    result[i] = tagged
                ids, size = [], 0
        return result

    return decode_many


@dataclass
class HiddenMarkovTagger:
    tags: list[str]
    log_start: np.ndarray            # [T]
    log_trans: np.ndarray            # [T, T]   previous -> next
    log_emit: dict[str, np.ndarray]  # word in lower case -> [T]
    log_unknown: np.ndarray          # [T]
    log_endings: dict[str, np.ndarray] = field(default_factory=dict)

    def decoder(self):
        return viterbi_decoder(self.tags, self.log_start, self.log_trans, self.log_emit, self.log_unknown, self.log_endings)

    def decode(self, words: Sequence[str]) -> list[str]:
        """Most likely tag sequence (Viterbi)."""
        return self.decoder()([list(words)])[0]


def _vectors(weights: DataFrame, key: str, index: dict[str, int]) -> dict[str, np.ndarray]:
    """Weight per tag of the ``MOST_ENTRIES`` keys with the largest weights."""
    rows = weights.groupBy(key).agg(F.sum("weight").alias("total"), F.map_from_entries(F.collect_list(F.struct("tag", "weight"))).alias("tags"))
    found = {}
    for r in rows.orderBy(F.desc("total"), key).limit(MOST_ENTRIES).collect():
        found[r[key]] = np.zeros(len(index))
        for tag, weight in r["tags"].items():
            found[r[key]][index[tag]] = weight
    return found


def train_tagger(pos_lexicon: DataFrame, sentences: DataFrame) -> HiddenMarkovTagger:
    """Fit the tagger on a lexicon (word, tag, freq) and on tagged sentences
    (sentence_id, position, word, tag).  Case makes no difference.

    Lexicon words stay known whether the sentences hold them or not.  Beyond
    ``MOST_ENTRIES`` words, the rarest ones are judged by their endings.  Both
    tables may be empty; a word then counts as a noun."""
    word = F.lower("word").alias("word")
    lexicon = pos_lexicon.groupBy(word, "tag").agg(F.sum("freq").alias("freq"))
    share = LEXICON_WEIGHT * F.col("freq") / F.sum("freq").over(Window.partitionBy("word"))
    seen = sentences.groupBy(word, "tag").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    weights = lexicon.select("word", "tag", share.alias("weight")).union(seen).groupBy("word", "tag").agg(
        F.sum("weight").alias("weight")).persist()
    totals = {r["tag"]: r["weight"] for r in weights.groupBy("tag").agg(F.sum("weight").alias("weight")).collect()}
    tags = sorted(totals.keys() | {P.DEFAULT_TAG})
    index = {t: i for i, t in enumerate(tags)}
    n = len(tags)

    previous = F.lag("tag").over(Window.partitionBy("sentence_id").orderBy("position"))
    counts = np.full((n + 1, n), 0.1)  # smoothing; the last row is the start of a sentence
    pairs = sentences.select(previous.alias("previous"), "tag").groupBy("previous", "tag").agg(F.count(F.lit(1)).alias("n"))
    for r in pairs.collect():
        counts[index.get(r["previous"], n), index[r["tag"]]] += r["n"]
    log_moves = np.log(counts / counts.sum(axis=1, keepdims=True))

    # P(word | tag) is proportional to P(tag | word) / P(tag).
    prior = np.array([totals.get(t, 0.0) for t in tags]) + 0.5
    prior /= prior.sum()
    known = {w: np.log((v / v.sum() + 1e-6) / prior) for w, v in _vectors(weights, "word", index).items()}

    own = F.col("weight") / F.sum("weight").over(Window.partitionBy("word"))
    sizes = F.sequence(F.lit(0), F.least(F.lit(ENDING), F.length("word")))
    endings = weights.select("word", "tag", own.alias("weight")).select(
        "tag", "weight", F.explode(F.transform(sizes, lambda k: F.right("word", k))).alias("ending"))
    ended = _vectors(endings.groupBy("ending", "tag").agg(F.sum("weight").alias("weight")), "ending", index)
    weights.unpersist()
    likely = {}
    for ending in sorted(ended, key=len):  # each ending leans on the next shorter one
        shorter = likely.get(ending[1:], prior) if ending else prior
        likely[ending] = (ended[ending] + shorter) / (ended[ending].sum() + 1)
    closed = np.where([t in OPEN_TAGS for t in tags], 1, 1e-3)
    log_endings = {e: np.log(closed * p / prior + 1e-9) for e, p in likely.items()}
    unknown = log_endings.pop("", np.log(np.where(np.array(tags) == P.DEFAULT_TAG, 1, 1e-6)))
    return HiddenMarkovTagger(tags, log_moves[n], log_moves[:n], known, unknown, log_endings)


def tag_in_context(texts: DataFrame, tagger: HiddenMarkovTagger,
                   key_cols: Sequence[str], text_col: str = "text") -> DataFrame:
    """One row per word: key..., position (0-based), word, tag, with the
    message decoded as a whole.  Words are split on single spaces."""
    # The decoder closure travels inside the pickled function; PySpark ships
    # a command of more than 1 MB as a broadcast variable by itself.
    viterbi = tagger.decoder()

    @F.pandas_udf("array<string>")
    def decode(texts: pd.Series) -> pd.Series:
        return pd.Series(viterbi([[x for x in t.split(" ") if x] for t in texts.fillna("")]), dtype=object)

    # Only texts and tags pass through Python; Spark pairs them and makes the rows.
    tagged = texts.select(*key_cols, F.array_remove(F.split(text_col, " "), "").alias("word"), decode(text_col).alias("tag"))
    return tagged.select(*key_cols, F.posexplode(F.arrays_zip("word", "tag")).alias("position", "_w")).select(
        *key_cols, "position", "_w.word", "_w.tag")


def lemmatize_in_context(texts: DataFrame, tagger: HiddenMarkovTagger, lemmas: DataFrame, key_cols: Sequence[str],
                         text_col: str = "text", most_lemmas: int = MOST_ENTRIES) -> DataFrame:
    """Replace every word by its lemma (``lemmas``: word, pos, lemma; one row per word
    and pos): the verb's where the word's tag in context contains a 'v', else the
    noun's.  Words without one stay.  ``key_cols`` is a unique key of ``texts``.

    A dictionary of at most ``most_lemmas`` rows travels with the tagger, so texts
    are rewritten where they are.  With a larger one, words are joined and regrouped."""
    lemmas = lemmas.where("word is not null and pos in ('n', 'v')").select("word", "pos", "lemma")
    rows = lemmas.limit(most_lemmas + 1).collect()
    if len(rows) > most_lemmas:
        pos = F.when(F.lower("tag").contains("v"), "v").otherwise("n")
        tagged = tag_in_context(texts, tagger, key_cols, text_col).withColumn("pos", pos)
        entry = F.struct("position", F.coalesce("lemma", "word").alias("w"))
        return (tagged.join(broadcast_if_small(lemmas), ["word", "pos"], "left").groupBy(*key_cols)
                .agg(F.array_sort(F.collect_list(entry)).alias("_e"))
                .select(*key_cols, F.array_join(F.transform("_e", lambda e: e["w"]), " ").alias(text_col)))
    nouns, verbs = ({r["word"]: r["lemma"] for r in rows if r["pos"] == pos} for pos in "nv")
    by_tag = {t: verbs if "v" in t.lower() else nouns for t in tagger.tags}
    viterbi = tagger.decoder()

    @F.pandas_udf("string")
    def lemmatized(texts: pd.Series) -> pd.Series:
        messages = [[x for x in t.split(" ") if x] for t in texts.fillna("")]
        return pd.Series([" ".join([by_tag[t].get(w, w) for w, t in zip(words, tags)])
                          for words, tags in zip(messages, viterbi(messages))], dtype=object)

    return texts.select(*key_cols, lemmatized(text_col).alias(text_col))
