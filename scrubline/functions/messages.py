"""Column functions for topic records: payload decoding, lenient JSON
parsing of the two-field message, encoding, record ids and validation."""

from __future__ import annotations

import uuid
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed schema of an inbound message: two string fields.
MESSAGE_FIELDS = ("author_id", "text")
MESSAGE_SCHEMA = "author_id STRING, text STRING"

# Strict JSON: no single quotes, no NaN/Infinity, no comments, no leading
# zeros, no raw control characters inside strings.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_SPACE = r"[ \t\n\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value: Column | str) -> Column:
    """Binary payload -> UTF-8 text.  Ill-formed byte sequences become
    U+FFFD, one per maximal ill-formed subpart; valid text is unchanged."""
    return F.make_valid_utf8(_col(value).cast("string"))


# Closes the array that a payload is read in.  It is new in every process, so
# no payload can bring it along.
_MARKER = uuid.uuid4().hex


def _as_one_document(s: Column) -> Column:
    # The JSON reader ignores what follows a complete document.  Read as
    # [payload, marker], a payload that closes the array early, or holds
    # several documents, leaves the marker in another place or none.
    return F.concat(F.lit("["), s, F.lit(f',{{"{MESSAGE_FIELDS[0]}":"{_MARKER}"}}]'))


def only_document(docs: Column) -> Column:
    """The document of a payload read by ``message_documents``; NULL unless
    the payload is exactly one."""
    return F.when((F.size(docs) == 2) & (docs[1][MESSAGE_FIELDS[0]] == _MARKER), docs[0])


def _struct_ddl(fields, type_name: str) -> str:
    return "struct<" + ", ".join(f"`{f}`: {type_name}" for f in fields) + ">"


def message_documents(text_payload: Column | str, fields=MESSAGE_FIELDS) -> Column:
    """The payload read as an array of JSON documents (NULL when the text is
    not a JSON value list), followed by a marker; see ``only_document``."""
    return F.from_json(_as_one_document(_col(text_payload)), "array<" + _struct_ddl(fields, "string") + ">",
                       JSON_OPTIONS)


def parse_message(text_payload: Column | str, fields=MESSAGE_FIELDS) -> Column:
    """Parse decoded payload text as one JSON object with the given fields.

    Returns a struct; any payload that is not one JSON object (NULL, empty,
    malformed, an array, a scalar) gives a struct of NULL fields.  Strings
    give their value, other JSON values their compact JSON text.  Member
    names are case-sensitive; other members are ignored.
    """
    return only_document(message_documents(text_payload, fields))


def repaired_message(text_payload: Column | str) -> Column:
    """Read a payload whose member names are spelled in any case, or that wraps
    its object in a list of one.

    Returns a struct of author_id and text, or NULL unless the payload is such a
    document and exactly one member is named text and is a string.  author_id is
    NULL where none or several members have this name."""
    def read(element: str) -> tuple[Column, Column]:
        mark = f'{{"{MESSAGE_FIELDS[0]}":"{_MARKER}"}}'
        one, many = (F.from_json(F.concat(F.lit("["), _col(text_payload), F.lit(f",{end}]")), f"array<{kind}>", JSON_OPTIONS)
                     for end, kind in ((mark, element), (f"[{mark}]", f"array<{element}>")))
        return one, many
    one, many = read("map<string, string>")
    # The other members are not read here, so they cannot spoil the record.
    spellings = ["".join(s) for s in product(*((c, c.upper()) for c in MESSAGE_FIELDS[1]))]
    one_typed, many_typed = read(_struct_ddl((MESSAGE_FIELDS[0], *spellings), "variant"))
    alone = (F.size(one) == 2) & (F.get(one, 1)[MESSAGE_FIELDS[0]] == _MARKER)
    listed = ((F.size(many) == 2) & (F.size(F.get(many, 0)) == 1)
              & (F.get(F.get(many, 1), 0)[MESSAGE_FIELDS[0]] == _MARKER))
    members = F.when(alone, F.get(one, 0)).when(listed, F.get(F.get(many, 0), 0))
    # Fields that differ by case only cannot be told apart by name.
    apart = "struct<" + ", ".join(f"f{i}: variant" for i in range(len(spellings) + 1)) + ">"
    typed = F.when(alone, F.get(one_typed, 0)).when(listed, F.get(F.get(many_typed, 0), 0)).cast(apart)

    def named(field: str) -> Column:
        return F.filter(F.map_entries(members), lambda m: F.lower(m["key"]) == field)
    is_string = F.coalesce(*(F.schema_of_variant(typed[f"f{i}"]) for i in range(1, len(spellings) + 1))) == "STRING"
    author, text = (named(f) for f in MESSAGE_FIELDS)
    return F.when((F.size(text) == 1) & is_string, F.struct(
        F.when(F.size(author) == 1, author[0]["value"]).alias(MESSAGE_FIELDS[0]), text[0]["value"].alias(MESSAGE_FIELDS[1])))


def parse_payload(value: Column | str, fields=MESSAGE_FIELDS) -> Column:
    """decode_payload followed by parse_message."""
    return parse_message(decode_payload(value), fields)


def encode_message(*cols: Column | str) -> Column:
    """Pack the given columns, in order, into one compact JSON object;
    NULL members are left out (both NULL gives {})."""
    return F.to_json(F.struct(*[_col(c) for c in cols]))


def record_id(topic: Column | str = "topic", partition: Column | str = "partition",
              offset: Column | str = "offset") -> Column:
    """Replay-safe id of a record: 'topic/partition/offset'."""
    return F.concat(_col(topic), F.lit("/"), _col(partition).cast("string"), F.lit("/"),
                    _col(offset).cast("string"))


def key_id(*key_cols: Column | str) -> Column:
    """Stable id from real key columns (SHA-256 of their values); with no
    key columns, a random UUID, which is not replay-safe."""
    if not key_cols:
        return F.expr("uuid()")
    parts = [F.coalesce(_col(c).cast("string"), F.lit("\u0000")) for c in key_cols]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


# Validation outcomes, in the order they are tested.
REASONS = ("null_payload", "bad_utf8", "not_json", "not_object", "no_text",
           "text_not_string", "no_author")


def typed_documents(value: Column | str) -> Column:
    """The decoded payload read as an array of VARIANT documents."""
    return F.from_json(_as_one_document(decode_payload(value)), "array<variant>", JSON_OPTIONS)


def validation_reason(value: Column | str, typed: Column | None = None) -> Column:
    """The first validation failure of a binary payload, or NULL when the
    payload is a usable message.

    A valid payload is read once, as VARIANT documents, which tells the
    member types apart (pass ``typed`` when that read is already a column).
    The string reads run only where the VARIANT read failed (invalid JSON,
    or duplicate keys inside a nested value)."""
    value = _col(value)
    raw = value.cast("string")
    s = F.make_valid_utf8(raw)
    wrapped = _as_one_document(s)
    typed = typed_documents(value) if typed is None else typed
    any_doc = F.from_json(wrapped, "array<string>", JSON_OPTIONS)
    marked = F.try_variant_get(typed[1], f"$.{MESSAGE_FIELDS[0]}", "string") == _MARKER
    one_doc = F.when(typed.isNotNull(), F.coalesce((F.size(typed) == 2) & marked, F.lit(False))).otherwise(
        F.coalesce((F.size(any_doc) == 2) & F.contains(any_doc[1], F.lit(_MARKER)), F.lit(False)))
    is_object = s.rlike(r"\A" + _JSON_SPACE + r"*\{")
    doc = typed[0]
    text_v = F.variant_get(doc, "$.text", "variant")
    author_v = F.variant_get(doc, "$.author_id", "variant")
    plain = message_documents(s)[0]
    no_text = F.when(typed.isNull(), plain["text"].isNull()).otherwise(
        text_v.isNull() | F.coalesce(F.is_variant_null(text_v), F.lit(False)))
    text_not_string = F.coalesce(F.schema_of_variant(text_v) != "STRING", F.lit(False))
    no_author = F.when(typed.isNull(), plain["author_id"].isNull()).otherwise(
        author_v.isNull() | F.coalesce(F.is_variant_null(author_v), F.lit(False)))
    return (
        F.when(value.isNull(), F.lit("null_payload"))
        .when(~F.is_valid_utf8(raw), F.lit("bad_utf8"))
        .when(~one_doc, F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(no_text, F.lit("no_text"))
        .when(text_not_string, F.lit("text_not_string"))
        .when(no_author, F.lit("no_author"))
    )
