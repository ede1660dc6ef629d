"""Text expressions: ASCII folding, word splitting and single-separator tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that are not Unicode white space (tab, U+00A0 and U+3000
# included); (?U) switches Java's \s to the Unicode White_Space property.
WORD_PATTERN = r"(?U)\S+"

# The single-character separators of Java's String.split("\\s"): space, tab,
# line feed, carriage return, form feed and vertical tab.
SEPARATOR_CLASS = "[ \\t\\n\\r\\f\\x0B]"


def ascii_only(col: Column | str) -> Column:
    """Delete every character outside U+0000..U+007F; NULL stays NULL."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"[^\x00-\x7F]", "")


def words(col: Column | str) -> Column:
    """Array of whitespace-delimited words; case and punctuation are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0)


def single_separator_tokens(col: Column | str) -> Column:
    """Array of tokens split at every single separator character.

    Leading and inner empty tokens are kept and trailing ones dropped, the
    way Java's ``String.split`` behaves: ``' a  b '`` gives
    ``['', 'a', '', 'b']``, ``''`` gives ``['']`` and ``'   '`` gives ``[]``.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, SEPARATOR_CLASS + "+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, SEPARATOR_CLASS, -1)))
