"""Column expressions for splitting text into lines and words.

The word rule is the one of Java's ``String.split(" ")`` as used by classic
word-count jobs:

* an empty line is one word, the empty string;
* otherwise trailing spaces (U+0020 only) are dropped, and a line that was
  nothing but spaces has no words;
* the rest splits at every single space, so leading and doubled spaces make
  empty words.

Tabs, no-break spaces, carriage returns and every other character stay inside
words.  Nothing is case-folded, trimmed or normalised: words compare by exact
code points.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks a text reader splits on: CRLF, LF or CR.
LINE_BREAK_PATTERN = r"\r\n|\n|\r"


# Makes an array of words from a line; any rule may be passed where words are counted.
SplitRule = Callable[[Column], Column]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_words(line: Column | str) -> Column:
    """The words of one line as ``array<string>``, by the split rule above."""
    v = _col(line)
    kept = F.rtrim(v)
    return (
        F.when(v == F.lit(""), F.array(F.lit("")))
        .when(kept == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(kept, " "))
    )


def white_space_words(line: Column | str) -> Column:
    """The longest runs of characters that are not Unicode white space; none is empty."""
    return F.regexp_extract_all(_col(line), F.lit(r"\P{IsWhite_Space}+"), F.lit(0))


def neighbours(words: Column) -> Column:
    """Every two words that follow each other, joined by one space."""
    pairs = F.size(words) - 1
    joined = F.zip_with(F.slice(words, 1, pairs), F.slice(words, 2, pairs), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(pairs > 0, joined)


def split_lines(text: Column | str) -> Column:
    """Split a text holding line breaks (LF, CR or CRLF) into its lines.

    A text without breaks is one line; a break at the very end leaves a final
    empty line, as a byte-level split would.
    """
    return F.split(_col(text), LINE_BREAK_PATTERN, -1)


def pair_text(key: Column | str, count: Column | str) -> Column:
    """Render a pair as the text ``(key,count)``, with no quoting or escaping."""
    return F.concat(F.lit("("), _col(key), F.lit(","), _col(count).cast("string"), F.lit(")"))
