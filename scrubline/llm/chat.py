"""Chat records of many layouts as one training format.

Which fields a record has, nested ones included, is hashed; the hash selects a
declared mapping from that layout to turns of role and text.  Turns are then
written between control strings, and the spans that a model should learn are
returned beside the text.  All steps are built-in column expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Layouts as lists of (role, field), or as (array, role field, text field).
LAYOUTS: list[list[tuple[str, str]] | tuple[str, str, str]] = [
    ("messages", "role", "content"),
    ("conversations", "from", "value"),
    ("turns", "role", "text"),
    [("user", "prompt"), ("assistant", "completion")],
    [("user", "prompt"), ("assistant", "response")],
    [("system", "system"), ("user", "prompt"), ("assistant", "response")],
    [("user", "question"), ("assistant", "answer")],
    [("user", "instruction"), ("assistant", "output")],
    [("user", "instruction"), ("user", "input"), ("assistant", "output")],
]
#: Other names of the three roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: A control string's first character and what follows it, as patterns: those
#: of this format and those that common tokenizers and chat formats reserve.
_FIRST, _REST = r"([<\[])", r"(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    """Break control strings in a text with a backslash after their first character."""
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _FIRST + r"(\\*)\\" + _REST, "$1$2$3")


def _paths(layout) -> list[str]:
    if isinstance(layout, tuple):
        return [f"{layout[0]}[].{layout[1]}", f"{layout[0]}[].{layout[2]}"]
    return [field for _, field in layout]


def _fingerprint_of(paths: list[str]) -> str:
    return hashlib.md5(",".join(sorted(paths)).encode()).hexdigest()


def schema_fingerprint(record: Column) -> Column:
    """Hash of those field paths of a VARIANT record that any layout uses;
    other fields make no difference."""
    def present(path: str) -> Column:
        if "[]." not in path:
            return F.try_variant_get(record, f"$.{path}", "variant").isNotNull()
        array, field = path.split("[].")
        return F.coalesce(F.exists(F.try_variant_get(record, f"$.{array}", "array<variant>"),
                                   lambda x: F.try_variant_get(x, f"$.{field}", "variant").isNotNull()), F.lit(False))
    paths = sorted({p for layout in LAYOUTS for p in _paths(layout)})
    return F.md5(F.concat_ws(",", *(F.when(present(p), F.lit(p)) for p in paths)))


def _turns(record: Column, layout) -> Column:
    def string(value: Column, field: str) -> Column:
        return F.coalesce(F.try_variant_get(value, f"$.{field}", "string"), F.lit(""))
    if isinstance(layout, tuple):
        array, role, text = layout
        turns = F.transform(F.try_variant_get(record, f"$.{array}", "array<variant>"),
                            lambda x: F.struct(string(x, role).alias("role"), string(x, text).alias("text")))
    else:
        turns = F.array(*(F.struct(F.lit(role).alias("role"), string(record, field).alias("text"))
                          for role, field in layout))
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.transform(turns, lambda t: F.struct(F.coalesce(F.try_element_at(names, t["role"]), t["role"]).alias("role"),
                                                 t["text"].alias("text")))


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to rows with a JSON record.

    ``loss_spans`` lists start (from 0) and length, in code points, of every
    assistant text in ``formatted``.  Missing texts and roles count as empty.
    Null or malformed records and unknown layouts give null for both."""
    parsed = records.withColumn("_v", F.try_parse_json(record)).withColumn("_schema", schema_fingerprint(F.col("_v")))
    turns = F.lit(None)
    for layout in LAYOUTS:
        turns = F.when(F.col("_schema") == _fingerprint_of(_paths(layout)), _turns(F.col("_v"), layout)).otherwise(turns)
    pieces = F.transform("_turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("text"),
        (t["role"] == "assistant").alias("learn")))
    nothing = F.array().cast("array<struct<start: long, length: long>>")
    start = F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("spans"))

    def step(state: Column, p: Column) -> Column:
        at, size = state["at"] + F.length(p["head"]), F.length(p["text"]).cast("long")
        span = F.array(F.struct(at.alias("start"), size.alias("length")))
        return F.struct((at + size + len(END)).alias("at"),
                        F.when(p["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))
    others = [c for c in records.columns if c not in ("formatted", "loss_spans")]
    return (parsed.withColumn("_turns", turns).withColumn("_pieces", F.explode(F.array(pieces)))
            .select(*others, F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
                    .alias("formatted"), F.aggregate("_pieces", start, step)["spans"].alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted chat."""
    def turn(x: Column) -> Column:
        parts = F.split(x, r"<\|text\|>|<\|end\|>")
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))
    parts = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
