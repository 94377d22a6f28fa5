"""Group spelling variants: words that differ by one letter, under their most usual form.

Letters are hashed to a few symbols.  Words one edit apart then have reduced
words at most one edit apart, and there are few reduced words around each one.
All of them are generated and joined with the reduced vocabulary; the original
strings decide about each match.  All steps are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.runtime import materialize

#: The reduced alphabet.
SYMBOLS = "abcdefgh"
#: Letters of Latin words: a-z and the code points U+00C0 to U+00FF.
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, least_chars: int = 1) -> DataFrame:
    """One row (doc_id, word) per run of at least ``least_chars`` Latin letters
    in ``docs`` (doc_id, text), with A-Z in lower case.  Null texts have none."""
    lower = F.translate("text", _CAPITALS, _CAPITALS.lower())
    runs = docs.select("doc_id", F.explode(F.split(lower, "[^a-zÀ-ÿ]+")).alias("word"))
    return runs.where(F.length("word") >= max(1, least_chars))


def reduced(word: Column) -> Column:
    """The word in the reduced alphabet: each letter becomes the symbol that its
    code point selects, all other characters the first symbol."""
    symbols = "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in LETTERS)
    return F.regexp_replace(F.translate(word, LETTERS, symbols), f"[^{SYMBOLS}]", SYMBOLS[0])


def neighbourhood(word: Column) -> Column:
    """A reduced word, and all words one edit away from it that lead to a pair
    of words not found from its other side: one symbol deleted, or replaced by a
    later symbol.  Insertions are the deletions of the longer word of a pair."""
    def edits(i: Column) -> Column:
        head, own, tail = F.substring(word, F.lit(1), i - 1), F.substring(word, i, F.lit(1)), F.substring(word, i + 1, F.length(word))
        later = F.filter(F.array(*map(F.lit, SYMBOLS)), lambda s: s > own)
        return F.concat(F.array(F.concat(head, tail)), F.transform(later, lambda s: F.concat(head, s, tail)))
    return F.array_distinct(F.concat(F.array(word), F.flatten(F.transform(F.sequence(F.lit(1), F.length(word)), edits))))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words of ``vocabulary`` (word, n; words distinct and not
    empty) that differ by one inserted, deleted or replaced character, once from
    each side: word, near and near_n."""
    words = vocabulary.select("word", "n", reduced(F.col("word")).alias("r"))
    around = words.select("word", "n", F.explode(neighbourhood(F.col("r"))).alias("key"))
    around = around.select("word", "n", F.xxhash64("key").alias("key")).alias("a")
    own = words.select("word", "n", F.xxhash64("r").alias("key")).alias("b")
    a, b = F.col("a.word"), F.col("b.word")
    once = (F.length(a) > F.length(b)) | (reduced(a) != reduced(b)) | (a < b)
    pairs = around.join(own, (F.col("a.key") == F.col("b.key")) & (F.levenshtein(a, b, 1) == 1) & once)
    return pairs.select(F.explode(F.array(
        F.struct(a.alias("word"), b.alias("near"), F.col("b.n").alias("near_n")),
        F.struct(b.alias("word"), a.alias("near"), F.col("a.n").alias("near_n")))).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the end of the chain of forms that starts at each word.
    Every round doubles the length of chain that is followed."""
    ends = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(ends.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        ends = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return ends


def spelling_variants(words: DataFrame, least_chars: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """The words of ``words`` (column word, one row per occurrence) with the word
    that each is probably a variant of.

    Counts words of at least ``least_chars`` characters and keeps those with at
    least ``least_count`` occurrences.  Gives, per word: form, its most frequent
    near word (ties: the first in code-point order) if that one is at least
    ``times`` (2 or more) times as frequent, else null; root, where following the forms
    ends; n, n_near (number of near words) and form_n.  Null words count as no
    words; an empty table gives none."""
    counts = words.where(F.length("word") >= max(1, least_chars)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = materialize(counts.where(F.col("n") >= least_count), "spelling-words")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= times * F.col("n")
    found = materialize(vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "spelling-forms")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
