"""Text helpers.

Spark's ``trim`` removes only spaces, but report files and the site listing carry tabs,
no-break spaces and other Unicode white space around names and labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII controls tab to carriage return,
# the file/group/record/unit separators, space, next line, no-break space, Ogham space,
# the en quad to hair space block, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in [0x9, 0xA, 0xB, 0xC, 0xD, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# The same set as a Java regular-expression character class body.
WHITESPACE = "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE_CHARS)

# Text shown for a missing dimension; it is then an ordinary value.
MISSING_TEXT = "nan"

_ONLY_WHITESPACE = f"^[{WHITESPACE}]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode white space included.

    ``btrim`` with an explicit character set is a plain scan from both ends, much cheaper
    than a regular expression on every value.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def dimension_text(c: Column | str, missing: str = MISSING_TEXT) -> Column:
    """A dimension as the analytics read it: trimmed, and text for NULL."""
    return F.coalesce(strip_text(c), F.lit(missing))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or white space only."""
    return _col(c).rlike(_ONLY_WHITESPACE)


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; anything else is kept as written."""
    c = _col(c)
    return F.when(c != "", c)
