"""Text predicates and renderings used by cohort selection and loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what a load strips from both ends.
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))


def java_quote(text: str) -> str:
    """Quote ``text`` for a Java regular expression so it matches literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def phrase_pattern(phrases: Sequence[str]) -> str:
    """Pattern for any phrase bounded by whitespace or the ends of the value.

    Commas and semicolons are not boundaries, and matching is case-sensitive,
    so 'I am a developer, sometimes' and 'Man;Woman' do not match.
    """
    if not phrases:
        raise ValueError("at least one phrase is needed")
    alternation = "|".join(java_quote(p) for p in phrases)
    return f"(?:^|\\s)(?:{alternation})(?:\\s|\\z)"


def contains_phrase(col: Column | str, phrases: Sequence[str]) -> Column:
    """True where the value holds one of ``phrases`` as a whitespace-bounded run.

    NULL stays NULL, so a filter on it drops the row.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(phrase_pattern(phrases))


def render_text(col: Column | str) -> Column:
    """The text a load stores: NULL as '', U+0000-U+0020 removed from both ends.

    Inner characters and other Unicode spaces are kept; 'NA' stays 'NA'.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.btrim(c.cast("string"), F.lit(CONTROL_CHARS)), F.lit(""))


def is_blank(col: Column | str) -> Column:
    """Non-null and made only of characters U+0000-U+0020 (or empty)."""
    c = F.col(col) if isinstance(col, str) else col
    # cheap test first: only blank text, or text with a leading space or control character, sorts before '!'
    return c.isNotNull() & (c < F.lit("!")) & (F.btrim(c, F.lit(CONTROL_CHARS)) == F.lit(""))


def answer_items(col: Column | str) -> Column:
    """Distinct items of a ';'-separated multi-select answer.

    Empty items and the literal 'NA' are dropped; items compare exactly.
    A NULL answer gives NULL, which explodes to no rows.
    """
    c = F.col(col) if isinstance(col, str) else col
    items = F.split(c, ";", -1)
    return F.array_distinct(F.filter(items, lambda x: (x != F.lit("")) & (x != F.lit("NA"))))


def number_value(col: Column | str) -> Column:
    """An answer read as a number: digits with an optional fraction, else NULL.

    'NA', NULL, edge spaces and any other text give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]+(?:\.[0-9]+)?\z"), c.cast("double"))


def decode_utf8(col: Column | str) -> Column:
    """Binary to text as strict UTF-8: an invalid byte sequence fails the job."""
    c = F.col(col) if isinstance(col, str) else col
    return F.decode(c, "UTF-8")


def is_utf8(col: Column | str) -> Column:
    """Whether a binary value is well-formed UTF-8."""
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))
