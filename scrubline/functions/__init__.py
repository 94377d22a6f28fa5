"""Column -> Column expressions for message payloads and text cleaning."""

from scrubline.functions.messages import (
    MESSAGE_FIELDS,
    MESSAGE_SCHEMA,
    decode_payload,
    encode_message,
    key_id,
    parse_message,
    parse_payload,
    record_id,
    validation_reason,
)
from scrubline.functions.text import (
    blank_flag,
    clean_message_text,
    clean_pass,
    expand_abbreviations,
    filter_stop_word_tokens,
    is_blank,
    keep_plain_words,
    lowercase,
    remove_digits,
    remove_mentions,
    remove_noise,
    remove_punctuation,
    remove_stop_words,
    remove_urls,
    strip_non_ascii,
    strip_whitespace,
    whitespace_tokens,
)

__all__ = [
    "MESSAGE_FIELDS", "MESSAGE_SCHEMA", "decode_payload", "encode_message", "key_id", "parse_message", "parse_payload",
    "record_id", "validation_reason", "blank_flag", "clean_message_text", "clean_pass",
    "expand_abbreviations", "filter_stop_word_tokens", "is_blank", "keep_plain_words",
    "lowercase", "remove_digits", "remove_mentions", "remove_noise", "remove_punctuation",
    "remove_stop_words", "remove_urls", "strip_non_ascii", "strip_whitespace",
    "whitespace_tokens",
]
