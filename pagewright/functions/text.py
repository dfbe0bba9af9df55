"""Text expressions that behave like Python's string methods.

Java regular expressions and Spark's trim use narrower whitespace and line
break sets than Python's str.strip and str.splitlines, so the sets are
spelled out here once and every job uses these helpers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts (used by str.strip/str.split),
# as a Java regex character class.
PY_WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Line boundaries of Python's str.splitlines(): \r\n, then the single characters
# \n \r \v \f \x1c \x1d \x1e \x85 U+2028 U+2029.
PY_LINE_BREAK = "\\r\\n|[\\n\\r\\x0B\\f\\x1C-\\x1E\\x{85}\\x{2028}\\x{2029}]"

# HTML escaping as html.escape(quote=True) does it, ampersand first.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]


def py_strip(col: Column) -> Column:
    """str.strip(): remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(col, f"^{PY_WHITESPACE_CLASS}+|{PY_WHITESPACE_CLASS}+\\z", "")


def py_splitlines(col: Column) -> Column:
    """str.splitlines(): a final line break adds no line, empty text has none."""
    parts = F.split(col, PY_LINE_BREAK, -1)
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def normalize_newlines(col: Column) -> Column:
    """CRLF and lone CR become LF, as Python's text-mode reads do."""
    return F.regexp_replace(col, "\\r\\n?", "\n")


def decode_utf8(col: Column) -> Column:
    """UTF-8 text of a binary column with newlines normalized.

    Malformed byte sequences become U+FFFD instead of failing the job, so a
    binary file that reaches a text expression cannot stop a whole build.
    """
    return normalize_newlines(F.make_valid_utf8(col.cast("string")))


def html_escape(col: Column) -> Column:
    out = col
    for char, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out


def literal_regex(text: str) -> str:
    """Quote text for use inside a Java regular expression."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"
