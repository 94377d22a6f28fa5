"""Batch jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the tables
(``raw_messages``, ``stop_words``, ``pos_lexicon``, ``lemma_lexicon``,
``committed_offsets``, ``message_store``, ``documents``) and returns the
job's result as a DataFrame.  Jobs that must write (backfill, export,
quarantine, store merge, commit log) write under a fresh folder of the
session's shared checkpoint directory and return what they read back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import messages as M
from scrubline.functions import patterns as P
from scrubline.functions import text as T
from scrubline.operators import cleaning, context_tagger, corrections, counting, lexical, lookup, ranking, records, search, sketches, store
from scrubline.plans.tables import read_table
from scrubline.runtime import latest_run, materialize, new_work_dir, path_exists
from scrubline.sources import commits as C
from scrubline.sources import lexicons as LX
from scrubline.sources import topic as S
from scrubline.sources import wordlists as WL

SAMPLE_SEED = 20260601


# ---------------------------------------------------------------- inputs

def raw_records(spark: SparkSession, tables: str, spread: bool = False) -> DataFrame:
    """The topic's records.  ``spread`` is for jobs whose per-record text
    work dominates: a table with few splits is spread over all tasks."""
    raw = read_table(spark, tables, "raw_messages")
    return S.spread(raw) if spread else raw


def stop_words(spark: SparkSession, tables: str) -> list[str]:
    return WL.stop_word_list(read_table(spark, tables, "stop_words"))


def messages(spark: SparkSession, tables: str) -> DataFrame:
    return S.parse_messages(raw_records(spark, tables, spread=True))


def cleaned(spark: SparkSession, tables: str) -> DataFrame:
    """clean_text: parsed messages with cleaned, non-empty text."""
    return cleaning.clean_messages(messages(spark, tables), stop_words(spark, tables))


def cleaned_with_position(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned messages with topic, partition, offset and ts (repeats kept)."""
    return cleaning.clean_messages(S.topic_messages(raw_records(spark, tables, spread=True)),
                                   stop_words(spark, tables))


def backfill_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One cleaned row per record position with non-empty cleaned text.

    Cleaning is narrow and runs before the dedupe, so only cleaned rows are
    shuffled by position."""
    rows = records.distinct_records(cleaned_with_position(spark, tables))
    return rows.select(*S.POSITION, M.record_id().alias("id"), "ts", "author_id", "text")


def resolved_pos(spark: SparkSession, tables: str) -> DataFrame:
    return LX.resolve_pos_lexicon(read_table(spark, tables, "pos_lexicon"))


def resolved_lemmas(spark: SparkSession, tables: str) -> DataFrame:
    return LX.resolve_lemma_lexicon(read_table(spark, tables, "lemma_lexicon"))


def _text_job(spark: SparkSession, tables: str, fn) -> DataFrame:
    return cleaning.transform_text(messages(spark, tables), fn)


# ------------------------------------------------------- text operators

def lowercase_text(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-case the message text."""
    return _text_job(spark, tables, T.lowercase)


def remove_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Delete web links with the live job's narrow link pattern."""
    return _text_job(spark, tables, T.remove_urls)


def remove_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Delete @mentions."""
    return _text_job(spark, tables, T.remove_mentions)


def remove_punctuation(spark: SparkSession, tables: str) -> DataFrame:
    """Delete ASCII punctuation."""
    return _text_job(spark, tables, T.remove_punctuation)


def remove_digits(spark: SparkSession, tables: str) -> DataFrame:
    """Delete decimal digits of any script."""
    return _text_job(spark, tables, T.remove_digits)


def keep_plain_words(spark: SparkSession, tables: str) -> DataFrame:
    """Keep the plain a-z / digit / '_' / '.' words of three or more."""
    return _text_job(spark, tables, T.keep_plain_words)


def remove_noise(spark: SparkSession, tables: str) -> DataFrame:
    """The first cleaner of the live job."""
    return _text_job(spark, tables, T.remove_noise)


def expand_abbreviations(spark: SparkSession, tables: str) -> DataFrame:
    """The second cleaner of the live job."""
    return _text_job(spark, tables, T.expand_abbreviations)


def strip_non_ascii(spark: SparkSession, tables: str) -> DataFrame:
    """Keep code points 1 to 126."""
    return _text_job(spark, tables, T.strip_non_ascii)


def remove_stop_words(spark: SparkSession, tables: str) -> DataFrame:
    """The third cleaner of the live job."""
    words = stop_words(spark, tables)
    return _text_job(spark, tables, lambda c: T.remove_stop_words(c, words))


def flag_blank_text(spark: SparkSession, tables: str) -> DataFrame:
    """Blank flag as 'True'/'False' text and as a Boolean."""
    m = messages(spark, tables)
    return m.select("author_id", T.blank_flag("text").alias("blank"), T.is_blank("text").alias("is_blank"))


def filter_stop_word_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token arrays without stop words, ignoring case."""
    words = stop_words(spark, tables)
    m = messages(spark, tables)
    return m.select("author_id", T.filter_stop_word_tokens("text", words).alias("tokens"))


def drop_empty_text(spark: SparkSession, tables: str) -> DataFrame:
    """Messages whose text is neither NULL nor empty, unchanged."""
    return cleaning.drop_empty_text(messages(spark, tables))


def clean_text(spark: SparkSession, tables: str) -> DataFrame:
    """The live job's cleaning as a batch step."""
    return cleaned(spark, tables)


def clean_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The live job's cleaning over the documents table."""
    docs = S.spread(read_table(spark, tables, "documents")).select(
        F.col("doc_id").cast("string").alias("author_id"), "text")
    return cleaning.clean_messages(docs, stop_words(spark, tables))


# ------------------------------------------------------------- messages

def read_message_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Records with position and time beside the parsed message."""
    return S.topic_messages(raw_records(spark, tables))


def decode_payload(spark: SparkSession, tables: str) -> DataFrame:
    """Payload bytes as UTF-8 text."""
    return raw_records(spark, tables).select(M.decode_payload("value").alias("value"))


def parse_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Lenient JSON parse of every payload."""
    return messages(spark, tables)


def encode_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Each parsed message back as one compact JSON record."""
    return messages(spark, tables).select(M.encode_message("author_id", "text").alias("value"))


def add_record_id(spark: SparkSession, tables: str) -> DataFrame:
    """Replay-safe id from the record position."""
    raw = raw_records(spark, tables)
    m = raw.select(M.record_id().alias("id"), M.parse_payload("value").alias("m"))
    return m.select("id", F.col("m.author_id").alias("author_id"), F.col("m.text").alias("text"))


def quarantine_bad_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Route every record by validation outcome in one pass (valid records
    unchanged under outcome=ok) and return the quarantined ones with their
    reason and decoded payload."""
    out = new_work_dir(spark, "validated")
    records.route_by_validation(raw_records(spark, tables, spread=True), out)
    routed = spark.read.parquet(out)
    bad = routed.where(F.col("outcome") != "ok")
    return bad.select(*S.POSITION, M.decode_payload("value").alias("value"), F.col("outcome").alias("reason"))


def payload_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Records per validation outcome."""
    return records.validation_report(raw_records(spark, tables, spread=True))


# ------------------------------------------------------------ counting

def tokenize_words(spark: SparkSession, tables: str) -> DataFrame:
    """One row per ASCII-white-space separated word of the raw texts."""
    return counting.tokenize_words(messages(spark, tables))


def count_words(spark: SparkSession, tables: str) -> DataFrame:
    """Word count of the raw texts."""
    return counting.word_count(messages(spark, tables))


def word_count_after_cleaning(spark: SparkSession, tables: str) -> DataFrame:
    """Word count of the cleaned texts."""
    return counting.cleaned_word_count(cleaned(spark, tables))


def document_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word count of the cleaned documents."""
    return counting.cleaned_word_count(clean_documents(spark, tables))


def top_words_after_cleaning(spark: SparkSession, tables: str) -> DataFrame:
    """Top hundred cleaned words, ties at the cut kept."""
    wc = word_count_after_cleaning(spark, tables)
    return ranking.top_k_with_ties(wc, "count", 100).select("word", "count", "rank")


def word_count_per_author(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned word count per author."""
    return counting.cleaned_word_count(cleaned(spark, tables), by=("author_id",)).select(
        "author_id", "word", "count")


def author_vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct and total cleaned words per author."""
    return counting.vocabulary_size(cleaned(spark, tables), "author_id")


def _flagged(spark: SparkSession, tables: str, with_position: bool = False) -> DataFrame:
    src = S.topic_messages(raw_records(spark, tables, spread=True)) if with_position else messages(spark, tables)
    return cleaning.kept_flag(src, stop_words(spark, tables))


def cleaning_drop_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per author: records, with text, kept and dropped."""
    return records.drop_report(_flagged(spark, tables)).select(
        "author_id", "records", "with_text", "kept", "dropped")


def top_authors_by_kept_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Twenty authors with the most kept messages, ties kept."""
    report = records.drop_report(_flagged(spark, tables)).where(F.col("author_id").isNotNull())
    return ranking.top_k_with_ties(report, "kept", 20).select("author_id", "kept", "records", "rank")


def hourly_message_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC hour: records, kept records, distinct authors."""
    return records.hourly_counts(_flagged(spark, tables, with_position=True)).select(
        "window_start", "records", "kept", "authors")


def trending_words_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Ten most used cleaned words per UTC hour, ties kept."""
    rows = cleaned_with_position(spark, tables).select(records.hour_start("ts").alias("window_start"), "text")
    wc = counting.cleaned_word_count(rows, by=("window_start",))
    top = ranking.top_k_with_ties(wc, "count", 10, group_cols=("window_start",))
    return top.select("window_start", "word", "count", "rank")


def abbreviation_rule_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Messages in which each abbreviation rule fires at least once, on the
    text as it stands just before that rule.  The seventeen flags are
    computed in one projection, so each intermediate text is built once,
    then summed in one partial aggregation."""
    x = T.lowercase(F.col("text"))
    flags = []
    for i, (body, scope, rep) in enumerate(P.ABBREVIATION_RULES, start=1):
        pat = P.rule_pattern(body, scope)
        flags.append(x.rlike(pat).cast("int").alias(f"r{i}"))
        x = F.regexp_replace(x, pat, rep)
    n = len(P.ABBREVIATION_RULES)
    hits = (messages(spark, tables).where(F.col("text").isNotNull()).select(*flags)
            .agg(*[F.sum(f"r{i}").alias(f"r{i}") for i in range(1, n + 1)]))
    stack = "stack({}, {}) as (rule_no, messages)".format(
        n, ", ".join(f"{i}, coalesce(r{i}, 0)" for i in range(1, n + 1)))
    return hits.selectExpr(stack).select(F.col("rule_no").cast("int"), F.col("messages").cast("bigint"))


def noise_counts_per_author(spark: SparkSession, tables: str) -> DataFrame:
    """Per author: messages, links and mentions the cleaner removes."""
    m = messages(spark, tables).where(F.col("text").isNotNull())
    low = T.lowercase(F.col("text"))
    urls = F.regexp_count(low, F.lit(P.URL_PATTERN))
    mentions = F.regexp_count(T.remove_urls(low), F.lit(P.MENTION_PATTERN))
    per = m.select("author_id", urls.alias("u"), mentions.alias("mn"))
    return per.groupBy("author_id").agg(F.count(F.lit(1)).alias("messages"), F.sum("u").alias("urls"),
                                        F.sum("mn").alias("mentions"))


def cleaning_stage_survival(spark: SparkSession, tables: str) -> DataFrame:
    """How many messages with text are still non-empty after each cleaning
    stage (remove_noise, then expand_abbreviations, then remove_stop_words),
    to see which stage empties messages."""
    words = stop_words(spark, tables)
    m = messages(spark, tables).where(F.col("text").isNotNull())
    staged = m.select(F.explode(F.array(T.remove_noise("text"))).alias("s1"))
    staged = staged.select("s1", F.explode(F.array(T.expand_abbreviations("s1", after_noise=True))).alias("s2"))
    staged = staged.select("s1", "s2", F.explode(F.array(T.remove_stop_words("s2", words))).alias("s3"))
    agg = staged.agg(F.count(F.lit(1)).alias("n0"), F.count(F.when(F.col("s1") != "", 1)).alias("n1"),
                     F.count(F.when(F.col("s2") != "", 1)).alias("n2"),
                     F.count(F.when(F.col("s3") != "", 1)).alias("n3"))
    stack = ("stack(4, 0, 'input', n0, 1, 'remove_noise', n1, 2, 'expand_abbreviations', n2, "
             "3, 'remove_stop_words', n3) as (stage_no, stage, messages)")
    return agg.selectExpr(stack).select(F.col("stage_no").cast("int"), "stage", F.col("messages").cast("bigint"))


def mentioned_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """How often each @handle is mentioned: the matches remove_mentions
    deletes from the lower-cased, link-free text, counted per handle."""
    m = messages(spark, tables).where(F.col("text").isNotNull())
    low = T.remove_urls(T.lowercase(F.col("text")))
    handles = F.regexp_extract_all(low, F.lit("@(" + P.WORD_CLASS + "+)"), 1)
    return m.select(F.explode(handles).alias("account")).groupBy("account").agg(F.count(F.lit(1)).alias("count"))


# ------------------------------------------------------ record reports

def author_activity_span(spark: SparkSession, tables: str) -> DataFrame:
    """Per author: distinct records, first and last record time."""
    return records.author_activity(S.topic_messages(raw_records(spark, tables)))


def late_record_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per partition: how late timestamps run against offset order."""
    return records.late_records(raw_records(spark, tables))


def retried_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Producer retries: equal key and payload at two or more offsets."""
    return records.retried_payloads(raw_records(spark, tables)).select(
        "partition", "key", "value", "copies", "first_offset", "last_offset")


def latest_committed_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Per partition: the offset the job would resume from."""
    return C.latest_committed_offsets(read_table(spark, tables, "committed_offsets"))


def consumer_lag_per_partition(spark: SparkSession, tables: str) -> DataFrame:
    """Per partition: how far the committed position trails the end."""
    eff = latest_committed_offsets(spark, tables)
    return records.consumer_lag(raw_records(spark, tables), eff)


def resume_from_committed_offsets(spark: SparkSession, tables: str, commit_log: str | None = None) -> DataFrame:
    """Process exactly the records at or above the effective commits, then
    append the new commits (next offset per partition) to ``commit_log``.

    The next run with the same log starts where this one ended.  Without a
    log, commits go to a new folder."""
    commits = read_table(spark, tables, "committed_offsets")
    log = commit_log or new_work_dir(spark, "commits")
    if path_exists(spark, log):
        commits = commits.unionByName(spark.read.parquet(log))
    eff = C.latest_committed_offsets(commits)
    todo = records.unprocessed_records(raw_records(spark, tables), eff)
    rows = cleaning.clean_messages(S.topic_messages(todo), stop_words(spark, tables))
    done = materialize(records.distinct_records(rows).select(*S.POSITION, "author_id", "text"), "resume")
    reached = todo.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset"))
    reached.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(log)
    return done


# ------------------------------------------------------- backfill/store

def backfill_clean_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Clean every retained record once and write the rows to a table."""
    out = new_work_dir(spark, "backfill")
    backfill_rows(spark, tables).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def export_cleaned_by_day(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write cleaned rows under ``out``, partitioned by UTC day.  A later run's
    export takes the place of the earlier one (see ``records.export_by_day``)."""
    out = out or new_work_dir(spark, "export")
    records.export_by_day(backfill_rows(spark, tables).select("ts", "id", "author_id", "text"), out)
    return spark.read.parquet(latest_run(spark, out)).select("day", "id", "author_id", "text")


def sample_cleaned_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Reproducible one-percent sample of the backfilled rows."""
    rows = backfill_rows(spark, tables).select("id", "author_id", "text")
    return sketches.bernoulli_sample(rows, "id", 0.01, SAMPLE_SEED)


def message_store(spark: SparkSession, tables: str) -> DataFrame:
    return S.spread(read_table(spark, tables, "message_store"))


def reclean_message_store(spark: SparkSession, tables: str) -> DataFrame:
    """Today's cleaning over the stored texts."""
    return store.reclean(message_store(spark, tables), stop_words(spark, tables))


def clean_to_fixed_point(spark: SparkSession, tables: str) -> DataFrame:
    """Clean stored texts until a pass changes nothing."""
    return store.clean_to_fixed_point(message_store(spark, tables), stop_words(spark, tables))


def store_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stored texts that differ from today's cleaning of the same record."""
    return store.drift(read_table(spark, tables, "message_store"), backfill_rows(spark, tables))


def upsert_message_store(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the backfilled rows into the message store and write it back."""
    merged = store.upsert(read_table(spark, tables, "message_store"), backfill_rows(spark, tables))
    out = new_work_dir(spark, "message_store")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def repair_store_gaps(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Messages that count as processed but are missing from the store.  Writes
    the store with them added to ``out``, a new folder, and returns them."""
    raw, commits = raw_records(spark, tables, spread=True), latest_committed_offsets(spark, tables)
    rows = cleaning.clean_messages(S.topic_messages(records.processed_records(raw, commits)), stop_words(spark, tables))
    kept = records.with_record_id(records.distinct_records(rows))
    stored = read_table(spark, tables, "message_store")
    missing = materialize(store.missing_messages(stored, kept), "missing")
    store.with_messages(stored, missing).write.parquet(out or new_work_dir(spark, "message_store"))
    return missing


def rebuild_offset_commits(spark: SparkSession, tables: str, commit_log: str | None = None) -> DataFrame:
    """Which offset ranges of the topic are done, judged by the message store
    alone: a record is done if the store has its id or if cleaning leaves nothing
    to store.  Appends one commit per partition to ``commit_log`` (else a new
    folder), never past a record that is not done, so that a job that resumes from
    them loses nothing, whatever order the records were processed in."""
    cleaned = cleaning.kept_flag(S.topic_messages(raw_records(spark, tables, spread=True)), stop_words(spark, tables))
    rows = records.with_record_id(records.distinct_records(cleaned.select(*S.POSITION, "kept")))
    stored = read_table(spark, tables, "message_store").select("id").distinct().withColumn("stored", F.lit(True))
    done = ~F.col("kept") | F.col("stored").isNotNull()
    runs = materialize(records.offset_runs(rows.join(stored, "id", "left").select(*S.POSITION, done.alias("done"))), "runs")
    C.commits_from_runs(runs).write.mode("append").parquet(commit_log or new_work_dir(spark, "commits"))
    return runs


def replay_quarantined_messages(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Repair and clean messages that the live job drops for the spelling or
    wrapping of their fields.  Writes them, and the records that stay in
    quarantine, to ``out``, a new folder, by outcome."""
    out = out or new_work_dir(spark, "replayed")
    raw = records.distinct_records(records.unparsed_records(raw_records(spark, tables, spread=True)))
    read = raw.withColumn("_m", F.explode(F.array(M.repaired_message(M.decode_payload("value")))))
    fixed = cleaning.with_cleaned_text(read.select("*", F.col("_m.author_id").alias("author_id"), F.col("_m.text").alias("text")),
                                       stop_words(spark, tables))
    outcome = F.when(F.col("_m").isNull(), "quarantined").when(F.col("text") != "", "repaired").otherwise("empty")
    fixed.withColumn("outcome", outcome).drop("_m").write.partitionBy("outcome").parquet(out)
    repaired = spark.read.schema(fixed.drop("_m").schema.add("outcome", "string")).parquet(out).where("outcome = 'repaired'")
    return repaired.select(M.record_id().alias("id"), "author_id", "text")


def erase_author_messages(spark: SparkSession, tables: str, authors: Iterable[str] = ("200000000001",),
                          out: str | None = None) -> DataFrame:
    """The message store without anything that ``authors`` posted, written to
    ``out``, a new folder."""
    raw = raw_records(spark, tables)
    sent = raw.select(M.record_id().alias("id"), M.parse_payload("value")["author_id"].alias("author_id"),
                      M.decode_payload("key").alias("key"))
    out = out or new_work_dir(spark, "message_store")
    store.without_authors(read_table(spark, tables, "message_store"), sent, authors).write.parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------- tables for look-ups

def build_search_index(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Word index over the backfilled messages, written to ``out``, a new
    folder, for ``search.search``."""
    out = out or new_work_dir(spark, "search-index")
    lookup.write_shelved(search.word_index(backfill_rows(spark, tables)), out, "word", "id")
    return spark.read.parquet(out).drop("shelf")


def recent_messages_per_author(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Each author's ten newest cleaned messages, written to ``out``, a new
    folder, for ``lookup.read_shelved`` by author."""
    out = out or new_work_dir(spark, "recent-messages")
    newest = records.newest_per_author(backfill_rows(spark, tables)).select("author_id", "rank", "id", "ts", "text")
    lookup.write_shelved(newest, out, "author_id", "rank")
    return spark.read.parquet(out).drop("shelf")


def phrase_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of neighbouring cleaned words, scored against chance."""
    return search.phrase_scores(backfill_rows(spark, tables))


def copied_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Texts, equal after cleaning, that several authors posted."""
    return records.copied_texts(backfill_rows(spark, tables))


# --------------------------------------------------------- word lists

def load_stop_words(spark: SparkSession, tables: str) -> DataFrame:
    """The clean stop-word set as a table."""
    return WL.load_stop_words(read_table(spark, tables, "stop_words"))


def resolve_pos_lexicon(spark: SparkSession, tables: str) -> DataFrame:
    """One tag per word form."""
    return resolved_pos(spark, tables)


def resolve_lemma_lexicon(spark: SparkSession, tables: str) -> DataFrame:
    """One lemma per (word, pos)."""
    return resolved_lemmas(spark, tables)


def suggest_word_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Words of the cleaned messages that the lexicon lacks, with the word that
    was probably meant: candidates for new abbreviation rules."""
    lexicon = read_table(spark, tables, "pos_lexicon").where("word is not null")
    known = lexicon.groupBy(T.lowercase("word").alias("word")).agg(F.coalesce(F.sum("freq"), F.lit(0)).alias("weight"))
    return corrections.suggest_corrections(word_count_after_cleaning(spark, tables), known)


# ------------------------------------------------------------ lexical

def tag_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """One row per word of each backfilled message, with its lexicon tag."""
    rows = backfill_rows(spark, tables)
    words = rows.select("id", F.posexplode(F.split("text", " ")).alias("position", "word"))
    tagged = lexical.tag_words(words, resolved_pos(spark, tables))
    return tagged.select("id", F.col("position").cast("int"), "word", "tag")


def keep_content_words(spark: SparkSession, tables: str) -> DataFrame:
    """Nouns, adjectives and verbs of each cleaned message, padded."""
    rows = cleaned_with_position(spark, tables)
    lex = resolved_pos(spark, tables)
    try:
        drop = WL.collect_word_list(lexical.non_content_words(lex))
    except ValueError:
        collapsed = records.collapse_copies(rows.select(*S.POSITION, "author_id", "text"))
        kept = lexical.keep_content_words(collapsed, lex, key_cols=S.POSITION, max_inline=0)
        return records.expand_copies(kept).select("author_id", "text")
    return rows.select("author_id", lexical.content_words_column(F.col("text"), drop).alias("text"))


def content_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count of the content words of the cleaned messages."""
    words = counting.space_words(keep_content_words(spark, tables))
    return counting.count_words(words)


def _lemma_lookup(spark: SparkSession, tables: str) -> DataFrame:
    return LX.lemma_lookup(resolved_pos(spark, tables), resolved_lemmas(spark, tables))


def lemmatize_text(spark: SparkSession, tables: str) -> DataFrame:
    """Every cleaned word replaced by its lemma.

    Copies of a record are collapsed by position (one shuffle), lemmatized
    with a per-position regroup that reuses that partitioning, and expanded
    back to one row per delivered copy."""
    rows = cleaned_with_position(spark, tables).select(*S.POSITION, "author_id", "text")
    collapsed = records.collapse_copies(rows)
    lem = lexical.lemmatize(collapsed, _lemma_lookup(spark, tables), S.POSITION)
    return records.expand_copies(lem).select("author_id", "text")


def lemma_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count of the lemmatized cleaned words: words are counted first, so the
    lexicon joins distinct words only, and the counts summed per lemma."""
    counts = counting.count_words(counting.space_words(cleaned(spark, tables)))
    lemmas = lexical.lemma_words(counts, _lemma_lookup(spark, tables), keep=("count",))
    return lemmas.groupBy("word").agg(F.sum("count").alias("count"))


def _context_tagger(spark: SparkSession, tables: str) -> context_tagger.HiddenMarkovTagger:
    """The context tagger, which learns from the training split of the tagged sentences."""
    sentences = read_table(spark, tables, "tagged_sentences").where("split = 'train'")
    return context_tagger.train_tagger(read_table(spark, tables, "pos_lexicon"), sentences)


def tag_with_context_model(spark: SparkSession, tables: str) -> DataFrame:
    """Tags from a bigram hidden Markov model that decodes each cleaned
    message as a whole, one row per word: id, position, word, tag."""
    return context_tagger.tag_in_context(backfill_rows(spark, tables), _context_tagger(spark, tables), ["id"])


def lemmatize_in_context(spark: SparkSession, tables: str) -> DataFrame:
    """Lemmatize each cleaned message with the context tagger's tags (verb
    lemma for tags containing 'v', noun lemma otherwise): id, author_id,
    text."""
    return context_tagger.lemmatize_in_context(
        backfill_rows(spark, tables), _context_tagger(spark, tables), resolved_lemmas(spark, tables), ["id", "author_id"])


def lexicon_tag_confusion(spark: SparkSession, tables: str) -> DataFrame:
    """How often each hand-made tag meets each tag that the lexicon gives."""
    words = read_table(spark, tables, "tagged_sentences").groupBy(T.lowercase(F.col("word")).alias("word"), F.col("tag").alias("own")).agg(
        F.count(F.lit(1)).alias("words"))
    tagged = lexical.tag_words(words, resolved_pos(spark, tables))
    return tagged.groupBy(F.col("own").alias("tag"), F.col("tag").alias("lexicon_tag")).agg(F.sum("words").alias("words"))


# ------------------------------------------------------------ sketches

def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of the distinct cleaned words."""
    return sketches.approx_distinct(counting.space_words(cleaned(spark, tables)), "word")


def approx_distinct_authors_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of distinct authors per UTC hour."""
    m = S.topic_messages(raw_records(spark, tables)).select(
        records.hour_start("ts").alias("window_start"), "author_id")
    return sketches.approx_distinct(m, "author_id", by=("window_start",), alias="authors")


def approx_top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Heavy-hitter cleaned words (at least 1% of all words)."""
    return sketches.heavy_hitters(counting.space_words(cleaned(spark, tables)), 0.01)


def approx_text_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quantiles of message length in code points."""
    m = messages(spark, tables).where(F.col("text").isNotNull()).select(F.length("text").alias("len"))
    return sketches.approx_quantiles(m, "len", [0.5, 0.9, 0.99, 0.999])
