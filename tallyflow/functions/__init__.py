"""Column expressions shared by the operators: words, visitors, decoding, JSON."""

from tallyflow.functions.access import visitor_of
from tallyflow.functions.codec import is_utf8, utf8_text
from tallyflow.functions.text import line_words, pair_text, split_lines
from tallyflow.functions.timeparts import interval_start, seconds_between

__all__ = [
    "interval_start",
    "is_utf8",
    "line_words",
    "pair_text",
    "seconds_between",
    "split_lines",
    "utf8_text",
    "visitor_of",
]
