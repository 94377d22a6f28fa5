"""Character classes and patterns shared by the text cleaners.

The cleaners follow Python's Unicode rules for ``\\w``, ``\\d`` and
``str.split()``.  Java's ``\\w`` and ``\\s`` are ASCII-only, so the classes are
spelled out here as Java regular-expression fragments that Spark evaluates on
the JVM.
"""

# Word character: a letter or number of any script, or underscore.
# Combining marks are not word characters.
WORD_CLASS = r"[\p{L}\p{N}_]"

# White space as Python's str.isspace() defines it (used by str.split and
# str.strip): U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.  Not U+200B.
SPACE_CHARS = (
    r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
SPACE_CLASS = "[" + SPACE_CHARS + "]"

# The same white space as code points, and as a string for F.translate,
# which maps each of them to a plain space in one cheap pass.
SPACE_CODE_POINTS = (
    list(range(0x09, 0x0E)) + list(range(0x1C, 0x21)) + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
SPACE_STRING = "".join(chr(c) for c in SPACE_CODE_POINTS)

# Web links: scheme, an optional "www" plus any one character but a line
# feed, two host labels and plain path segments, optional final slash.  The
# path is matched without backtracking, so its length needs no stack.
URL_PATTERN = r"https?://(www[^\n])?" + WORD_CLASS + r"+\." + WORD_CLASS + r"+(?:/" + WORD_CLASS + r"++)*+/?"

# An @ followed by as many word characters as follow.
MENTION_PATTERN = "@" + WORD_CLASS + "+"

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
PUNCTUATION_CLASS = r"[!-/:-@\[-`{-~]"

# Decimal digits (Unicode category Nd) of any script.
DIGIT_CLASS = r"\p{Nd}"

# Tokens the plain-word filter keeps: three or more of a-z, 0-9, '_' or '.'.
PLAIN_WORD = r"[a-z0-9_.]{3,}"

# Characters outside code points 1 to 126.
NON_ASCII_CLASS = r"[^\x{01}-\x{7e}]"


def whole_word(body: str, word_class: str = WORD_CLASS) -> str:
    """Pattern matching ``body`` only where no word character touches it.

    ``body`` starts with one literal letter; the pattern tests that letter
    first and only then looks behind it, which lets the regex engine skip
    quickly over positions that cannot match."""
    first, rest = body[0], body[1:]
    if word_class == WORD_CLASS:
        # A literal character above U+FFFF makes the look-behind read whole
        # characters instead of halves.
        word_class = WORD_CLASS[:-1] + "\U00020000]"
    return first + "(?<!" + word_class + first + ")" + rest + "(?!" + word_class + ")"


def word_end(body: str, word_class: str = WORD_CLASS) -> str:
    """Pattern matching ``body`` only where no word character follows it."""
    return body + "(?!" + word_class + ")"


# The seventeen chat-abbreviation rules, applied in this order to lower-cased
# text: (pattern body, scope, replacement).  Scope "word" means whole word,
# "any" means anywhere (also inside words), "end" means at the end of a word.
ABBREVIATION_RULES = (
    ("thats", "word", "that is"),
    ("ive", "word", "i have"),
    ("im", "word", "i am"),
    ("ya", "word", "yeah"),
    ("cant", "word", "can not"),
    ("dont", "word", "do not"),
    ("wont", "word", "will not"),
    ("id", "word", "i would"),
    ("wtf", "any", "what the fuck"),
    ("wth", "word", "what the hell"),
    ("r", "word", "are"),
    ("u", "word", "you"),
    ("k", "word", "OK"),
    ("sux", "word", "sucks"),
    ("no+", "word", "no"),
    ("coo+", "word", "cool"),
    ("rt", "end", ""),
)


def rule_pattern(body: str, scope: str, word_class: str = WORD_CLASS) -> str:
    """Java regular expression for one abbreviation rule."""
    if scope == "word":
        return whole_word(body, word_class)
    if scope == "end":
        return word_end(body, word_class)
    return body


# Part-of-speech tags whose words the content-word filter keeps: nouns,
# adjectives and verbs (Penn Treebank).
CONTENT_TAGS = (
    "NN", "NNP", "NNPS", "NNS",
    "JJ", "JJR", "JJS",
    "VB", "VBD", "VBG", "VBN", "VBP", "VBZ",
)

# Tag given to words the lexicon does not know.
DEFAULT_TAG = "NN"
