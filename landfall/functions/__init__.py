"""Column expressions shared by the jobs; all of them stay inside the JVM."""

from landfall.functions.text import (
    CONTROL_CHARS,
    answer_items,
    contains_phrase,
    decode_utf8,
    is_utf8,
    is_blank,
    java_quote,
    number_value,
    phrase_pattern,
    render_text,
)
from landfall.functions.stamps import name_stamp, stamp_name, utc_wall_clock

__all__ = [
    "CONTROL_CHARS", "answer_items", "contains_phrase", "decode_utf8", "is_utf8", "is_blank", "java_quote",
    "number_value", "phrase_pattern", "render_text", "name_stamp", "stamp_name",
    "utc_wall_clock",
]
