"""Plain-text expressions. Whitespace always means Unicode whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    substring,
    when,
)

from trawline.functions.arrays import bind

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_spaces(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, r"(?U)\s+", " ")


def squish(text: Column) -> Column:
    """Collapse whitespace and trim both ends."""
    return F.trim(collapse_spaces(text))


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def is_filled(text: Column) -> Column:
    """Check whether the text is non-null and contains a non-whitespace character."""
    return text.isNotNull() & text.rlike(r"(?U)\S")


def strip_bom(text: Column) -> Column:
    """Remove a leading byte-order mark."""
    return regexp_replace(text, "\\A\ufeff", "")


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all non-overlapping matches of the pattern, in order."""
    return regexp_extract_all(text, lit(pattern), group)


def head(text: Column, max_chars: int | None) -> Column:
    """Truncate the text to `max_chars` code points. None means no limit."""
    if max_chars is None:
        return text
    return when(
        octet_length(text) > max_chars, substring(text, 1, max_chars)
    ).otherwise(text)


def is_longer_than(text: Column, max_chars: int | None) -> Column:
    """Check whether the text exceeds `max_chars` code points.

    Checking the byte length first avoids counting code points for most rows.
    """
    if max_chars is None:
        return when(text.isNotNull(), False)
    return (octet_length(text) > max_chars) & (length(text) > max_chars)


def word_count(text: Column) -> Column:
    """Count whitespace-separated words."""
    return regexp_count(text, lit(r"(?U)\S+"))


def snippet(text: Column, max_chars: int) -> Column:
    """Normalize whitespace and truncate to `max_chars`, preferring sentence, then word breaks."""

    def truncate(line: Column) -> Column:
        prefix = regexp_replace(
            head(line, max_chars), r"(?s)\A(?:(.*)\. |(.*) ).*", "$1$2"
        )
        truncated = concat(rtrim(prefix), lit("…"))
        return when(length(line) > max_chars, truncated).otherwise(line)

    return bind(squish(text), truncate)


def snippet_truncation_type(line: Column, max_chars: int) -> Column:
    """Classify how `snippet` truncates whitespace-normalized text: none, sentence, word or hard."""
    prefix = head(line, max_chars)
    return (
        when(line.isNull() | (length(line) <= max_chars), "none")
        .when(prefix.contains(". "), "sentence")
        .when(prefix.contains(" "), "word")
        .otherwise("hard")
    )
