"""Readers for the topic, word lists, lexicons and the commit log."""

from scrubline.sources.commits import kafka_starting_offsets, latest_committed_offsets
from scrubline.sources.lexicons import lemma_lookup, resolve_lemma_lexicon, resolve_pos_lexicon
from scrubline.sources.topic import (
    POSITION,
    RAW_SCHEMA,
    parse_messages,
    read_kafka_topic,
    read_topic_table,
    topic_messages,
)
from scrubline.sources.wordlists import collect_word_list, load_stop_words, stop_word_list

__all__ = [
    "kafka_starting_offsets", "latest_committed_offsets", "lemma_lookup",
    "resolve_lemma_lexicon", "resolve_pos_lexicon", "POSITION", "RAW_SCHEMA",
    "parse_messages", "read_kafka_topic", "read_topic_table", "topic_messages",
    "collect_word_list", "load_stop_words", "stop_word_list",
]
