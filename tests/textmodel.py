"""Plain-Python model of the cleaners, written from their specification.

Used by the tests as a brute-force oracle: every Spark expression is compared
with this model row by row.  It uses Python's Unicode-aware regular
expressions and str methods, whose classes the Spark patterns spell out.
"""

from __future__ import annotations

import json
import re
import unicodedata

PUNCT = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

RULES = [
    (r"\bthats\b", "that is"), (r"\bive\b", "i have"), (r"\bim\b", "i am"),
    (r"\bya\b", "yeah"), (r"\bcant\b", "can not"), (r"\bdont\b", "do not"),
    (r"\bwont\b", "will not"), (r"\bid\b", "i would"), (r"wtf", "what the fuck"),
    (r"\bwth\b", "what the hell"), (r"\br\b", "are"), (r"\bu\b", "you"),
    (r"\bk\b", "OK"), (r"\bsux\b", "sucks"), (r"\bno+\b", "no"),
    (r"\bcoo+\b", "cool"), (r"rt\b", ""),
]
URL = re.compile(r"https?://(www.)?\w+\.\w+(/\w+)*/?")
MENTION = re.compile(r"@\w+")
DIGIT = re.compile(r"\d")
PLAIN = re.compile(r"[a-z0-9_.]{3,}")


def decode(b):
    return None if b is None else b.decode("utf-8", "replace")


def _json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _reject_constant(name):
    raise ValueError(name)


def parse(b):
    s = decode(b)
    if s is None:
        return (None, None)
    try:
        o = json.loads(s, parse_constant=_reject_constant)
    except ValueError:
        return (None, None)
    if not isinstance(o, dict):
        return (None, None)
    return (_json_text(o.get("author_id")), _json_text(o.get("text")))


def reason(b):
    if b is None:
        return "null_payload"
    try:
        s = b.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8"
    try:
        o = json.loads(s, parse_constant=_reject_constant)
    except ValueError:
        return "not_json"
    if not isinstance(o, dict):
        return "not_object"
    if o.get("text") is None:
        return "no_text"
    if not isinstance(o["text"], str):
        return "text_not_string"
    if o.get("author_id") is None:
        return "no_author"
    return None


def keep_plain(s):
    out = []
    for i, tok in enumerate(s.split()):
        if PLAIN.fullmatch(tok):
            out.append(tok if i == 0 else " " + tok)
    return "".join(out)


def remove_noise(s):
    s = s.lower()
    s = URL.sub("", s)
    s = MENTION.sub("", s)
    s = "".join(ch for ch in s if ch not in PUNCT)
    s = DIGIT.sub("", s)
    return keep_plain(s)


def expand(s):
    s = s.lower()
    for pat, rep in RULES:
        s = re.sub(pat, rep, s)
    return s.strip()


def remove_stop(s, stop):
    return " ".join(t for t in s.split() if t not in stop)


def clean_pass(s, stop):
    return remove_stop(expand(remove_noise(s)), stop)


def load_stop(entries):
    return {e.strip() for e in entries if e is not None and e.strip() != ""}


def strip_non_ascii(s):
    return "".join(ch for ch in s if 0 < ord(ch) < 127)


def blank(s):
    return s != "" and s.isspace()


def is_nd(ch):
    return unicodedata.category(ch) == "Nd"
