"""Text helpers shared by every decoder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, which is what "\s" means in
# the validation rules below.  Java's own "\s" only knows the ASCII six.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)


def utf8_text(col: Column | str) -> Column:
    """Bytes read as UTF-8; each maximal invalid byte sequence becomes U+FFFD.

    Null stays null and empty bytes give ''.  Valid text is unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def literal_pattern(sep: str) -> str:
    """A Java regex that matches ``sep`` literally."""
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_text(col: Column | str, sep: str) -> Column:
    """Split on every occurrence of ``sep``, keeping empty tokens.

    No trimming or case folding: 'a  b' on ' ' gives ['a', '', 'b'] and ''
    gives [''].  Null gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, literal_pattern(sep), -1)


def glob_to_regex(glob: str) -> str:
    """Anchored Java regex for a case-sensitive shell glob with ``*`` and ``?``.

    ``*`` matches any run of characters (newlines included), ``?`` one
    character; everything else is literal.
    """
    out = ["(?s)^"]
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(literal_pattern(ch))
    out.append("\\z")
    return "".join(out)
