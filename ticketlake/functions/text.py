"""Text expressions: white space, blanks, tokens and word counts.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. White space means space, tab, line breaks, form feed and the
no-break space U+00A0, which Java's ``\\s`` alone does not cover.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space everywhere in the warehouse.
WS_CLASS = "[\\s\\x{00A0}]"

# One character that is not white space.
NOT_WS = "[^\\s\\x{00A0}]"

# A token is a maximal run of Unicode letters (accents kept).
LETTER_RUN = "\\p{L}+"


def collapse_ws(c: Column) -> Column:
    """Collapse every white-space run to one space and trim both ends."""
    return F.regexp_replace(F.regexp_replace(c, WS_CLASS + "+", " "), "^ | $", "")


def key_text(c: Column) -> Column:
    """Lookup form of a label: white space collapsed and trimmed, lower case."""
    return F.lower(collapse_ws(c))


def blank(c: Column) -> Column:
    """True when the text is NULL or holds only white space."""
    return c.isNull() | ~F.rlike(c, F.lit(NOT_WS))


def nullif_blank(c: Column) -> Column:
    """Collapsed text, or NULL when nothing but white space remains."""
    cleaned = collapse_ws(c)
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def letter_tokens(c: Column) -> Column:
    """Array of lower-cased letter runs; empty array for NULL text."""
    runs = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(LETTER_RUN), 0)
    return F.transform(runs, lambda t: F.lower(t))


def word_count(c: Column) -> Column:
    """Number of maximal non-white-space runs; 0 for NULL or empty text."""
    return F.coalesce(
        F.regexp_count(c, F.lit("[^\\s\\x{00A0}]+")), F.lit(0)
    ).cast("int")
