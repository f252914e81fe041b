"""Word counting over text lines.

Every operator takes a DataFrame of lines with a ``value`` column (plus
``path`` and ``line_no`` where it groups by file) and returns a DataFrame.
Words follow ``functions.text.line_words`` unless the caller passes another split rule.

All counts are hash aggregations with map-side partial aggregation, so a word
that makes up a large share of the text is combined inside each task before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import SplitRule, line_words, neighbours, pair_text
from tallyflow.operators.keyed import count_by_key
from tallyflow.operators.ranking import top_k


def line_tokens(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """One row per token with its 0-based position: ``*keep, pos, token``."""
    return lines.select(*keep, F.posexplode(line_words(value)).alias("pos", "token"))


def words(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = (), split: SplitRule = line_words) -> DataFrame:
    """One row per word occurrence: ``*keep, word``."""
    return lines.select(*keep, F.explode(split(F.col(value))).alias("word"))


def word_count(lines: DataFrame, value: str = "value", split: SplitRule = line_words) -> DataFrame:
    """Occurrences of every word: ``word, cnt``."""
    return count_by_key(words(lines, value, split=split), "word")


def phrase_count(lines: DataFrame, split: SplitRule, value: str = "value") -> DataFrame:
    """Occurrences of every two neighbouring words of a line: ``phrase, cnt``."""
    split_once = lines.select(split(F.col(value)).alias("words"))
    return count_by_key(split_once.select(F.explode(neighbours(F.col("words"))).alias("phrase")), "phrase")


def word_count_text(counts: DataFrame) -> DataFrame:
    """Each count rendered as the text line ``(word,cnt)``: ``value``."""
    return counts.select(pair_text("word", "cnt").alias("value"))


def most_frequent_first(counts: DataFrame) -> DataFrame:
    """Counts sorted by ``cnt`` descending, range-partitioned for writing.

    Ties are broken by word so the output is repeatable.
    """
    return counts.orderBy(F.col("cnt").desc(), F.col("word"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words with ties at the cut: ``rank, word, cnt``."""
    return top_k(counts, "word", k)


def word_count_per_file(lines: DataFrame, value: str = "value", split: SplitRule = line_words) -> DataFrame:
    """Occurrences of every word in each file: ``path, word, cnt``."""
    return count_by_key(words(lines, value, keep=("path",), split=split), "path", "word")


def file_keywords(lines: DataFrame, k: int = 10, value: str = "value") -> DataFrame:
    """The ``k`` words that tell each file apart best, ties kept: ``path, rank, word, cnt, files, score``.

    ``score`` is the word's count in the file times the logarithm of how rare
    files with the word are, to 6 decimals; a word of every file scores nothing.
    Spark cuts each task's words to the best ``k`` per file before it deals them
    out by file, so no file's words meet in one task.
    """
    counts = word_count_per_file(lines, value)
    # Every count is above 0; reading it here lets both uses of the counts share one scan and shuffle.
    files = counts.groupBy("word").agg(F.count_if(F.col("cnt") > 0).alias("files"))
    all_files = lines.select(F.countDistinct("path")).scalar()
    rare = files.withColumn("__all", all_files).where(F.col("files") < F.col("__all"))
    scored = counts.join(rare, "word").withColumn("score", F.round(F.col("cnt") * F.ln(F.col("__all") / F.col("files")), 6))
    best = Window.partitionBy("path").orderBy(F.desc("score"))
    ranked = scored.where(F.col("score") > 0).withColumn("rank", F.rank().over(best)).where(F.col("rank") <= k)
    return ranked.select("path", "rank", "word", "cnt", "files", "score")


def word_file_frequency(lines: DataFrame, value: str = "value") -> DataFrame:
    """Number of distinct files holding each word: ``word, files``.

    First the distinct ``(path, word)`` pairs, then a count per word; both
    steps aggregate map-side.
    """
    pairs = words(lines, value, keep=("path",)).distinct()
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("files"))


def trending(words: DataFrame, k: int = 10) -> DataFrame:
    """Words of ``day, word`` rows whose share of the day's words rose most since the day before.

    ``day, rank, word, cnt, prev_cnt, rise`` for the ``k`` largest rises of each
    day, ties kept; a day after one without words has none.  A rise is a
    difference of fractions whose denominators a whole day shares, so ranks
    compare exact whole numbers.  Words are counted before anything is joined,
    and tasks cut their words to the best ``k`` of a day before dealing them out.
    """
    counts = count_by_key(words, "day", "word")
    by_day = Window.partitionBy("word").orderBy("day")
    known_before = F.lag("day").over(by_day) == F.date_sub("day", 1)
    counts = counts.withColumn("prev_cnt", F.when(known_before, F.lag("cnt").over(by_day)).otherwise(F.lit(0)))
    totals = counts.groupBy("day").agg(F.sum("cnt").cast("decimal(19,0)").alias("total"))
    before = totals.select(F.date_add("day", 1).alias("day"), F.col("total").alias("total_before"))
    gain = F.col("cnt") * F.col("total_before") - F.col("prev_cnt") * F.col("total")
    gained = counts.join(totals.join(before, "day"), "day").withColumn("gain", gain).where("gain > 0")
    largest = Window.partitionBy("day").orderBy(F.desc("gain"))
    rise = F.col("cnt") / F.col("total").cast("double") - F.col("prev_cnt") / F.col("total_before").cast("double")
    ranked = gained.withColumn("rank", F.rank().over(largest)).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "word", "cnt", "prev_cnt", rise.alias("rise"))


def _totals(lines: DataFrame, value: str, by: tuple[str, ...]) -> DataFrame:
    # posexplode_outer keeps lines without words as one row with a null word,
    # so a single scan counts lines, word occurrences and distinct words.
    exploded = lines.select(*by, F.posexplode_outer(line_words(value)).alias("pos", "word"))
    aggs = [
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.lit(1))).alias("lines"),
        F.count("word").alias("tokens"),
        F.countDistinct("word").alias("words"),
    ]
    return exploded.groupBy(*by).agg(*aggs) if by else exploded.agg(*aggs)


def corpus_totals(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row: ``lines, tokens, words`` (zeros for empty input)."""
    return _totals(lines, value, ())


def file_totals(lines: DataFrame, value: str = "value") -> DataFrame:
    """Per file: ``path, lines, tokens, words``."""
    return _totals(lines, value, ("path",))
