"""Batch jobs over landed text files (the ``text_lines`` table).

Each function takes a session and the dataset folder and returns a
DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL
over the tables registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.functions.text import SplitRule, line_words, white_space_words
from tallyflow.operators import duplicates, sketches, words
from tallyflow.session import new_work_dir
from tallyflow.sinks.files import read_pairs, write_pairs
from tallyflow.sources.tables import read_table
from tallyflow.sources.text import read_lines

TEXT_TABLE = "text_lines"

# Tokens of each line by the word rule, as a DuckDB common table expression.
TOKENS_SQL = """
WITH line_words AS (
  SELECT path, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS ws
  FROM text_lines),
toks AS (SELECT path, line_no, unnest(ws) AS word FROM line_words)
"""

LINE_TOKENS_SQL = TOKENS_SQL + """
SELECT path, line_no, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS token
FROM line_words
"""
WORD_COUNT_SQL = TOKENS_SQL + "SELECT word, count(*) AS cnt FROM toks GROUP BY word"
WORD_COUNT_TEXT_SQL = TOKENS_SQL + "SELECT '(' || word || ',' || count(*) || ')' AS value FROM toks GROUP BY word"
TOP_WORDS_SQL = TOKENS_SQL + """
, c AS (SELECT word, count(*) AS cnt FROM toks GROUP BY word)
SELECT rank, word, cnt FROM (
  SELECT CAST(rank() OVER (ORDER BY cnt DESC) AS INTEGER) AS rank, word, cnt FROM c) WHERE rank <= 10
"""
WORD_COUNT_PER_FILE_SQL = TOKENS_SQL + "SELECT path, word, count(*) AS cnt FROM toks GROUP BY path, word"
WORD_FILE_FREQUENCY_SQL = TOKENS_SQL + "SELECT word, count(DISTINCT path) AS files FROM toks GROUP BY word"
DISTINCT_WORD_TOTAL_SQL = TOKENS_SQL + """
SELECT (SELECT count(*) FROM text_lines) AS lines,
       (SELECT count(*) FROM toks) AS tokens,
       (SELECT count(DISTINCT word) FROM toks) AS words
"""
FILE_TOKEN_TOTALS_SQL = TOKENS_SQL + """
SELECT l.path, l.lines, coalesce(t.tokens, 0) AS tokens, coalesce(t.words, 0) AS words
FROM (SELECT path, count(*) AS lines FROM text_lines GROUP BY path) l
LEFT JOIN (SELECT path, count(*) AS tokens, count(DISTINCT word) AS words FROM toks GROUP BY path) t
USING (path)
"""
# Words of each line as the longest runs without Unicode white space.
PHRASE_COUNTS_SQL = r"""
WITH l AS (
  SELECT regexp_extract_all(value, '[^\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS ws
  FROM text_lines),
p AS (SELECT ws, unnest(range(1, len(ws))) AS i FROM l)
SELECT ws[i] || ' ' || ws[i + 1] AS phrase, count(*) AS cnt FROM p GROUP BY 1
"""
FILE_KEYWORDS_SQL = TOKENS_SQL + """
, c AS (SELECT path, word, count(*) AS cnt FROM toks GROUP BY path, word),
f AS (SELECT word, count(*) AS files FROM c GROUP BY word),
s AS (SELECT path, word, cnt, files, round(cnt * ln((SELECT count(DISTINCT path) FROM text_lines) / files), 6) AS score
      FROM c JOIN f USING (word))
SELECT path, rank, word, cnt, files, score FROM (
  SELECT path, CAST(rank() OVER (PARTITION BY path ORDER BY score DESC) AS INTEGER) AS rank, word, cnt, files, score
  FROM s WHERE score > 0) WHERE rank <= 10
"""
DUPLICATE_FILES_SQL = """
WITH lines AS (SELECT DISTINCT path, line_no, value FROM text_lines),
content AS (SELECT path, list(value ORDER BY line_no, value) AS vs, list(line_no ORDER BY line_no, value) AS ns FROM lines GROUP BY path)
SELECT path, kept_path FROM (SELECT path, min(path) OVER (PARTITION BY vs, ns) AS kept_path FROM content) WHERE path <> kept_path
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TEXT_TABLE)


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line with its position: ``path, line_no, pos, token``."""
    return words.line_tokens(_lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str, split: SplitRule = line_words) -> DataFrame:
    """Occurrences of every word, by any split rule: ``word, cnt``."""
    return words.word_count(_lines(spark, tables_dir), split=split)


def phrase_counts(spark: SparkSession, tables_dir: str, split: SplitRule = white_space_words) -> DataFrame:
    """Occurrences of every two neighbouring words, by any split rule: ``phrase, cnt``."""
    return words.phrase_count(_lines(spark, tables_dir), split)


def word_count_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's count as the text line ``(word,cnt)``: ``value``."""
    return words.word_count_text(words.word_count(_lines(spark, tables_dir)))


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words with ties at the cut: ``rank, word, cnt``."""
    return words.top_words(words.word_count(_lines(spark, tables_dir)), k)


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word per file: ``path, word, cnt``."""
    return words.word_count_per_file(_lines(spark, tables_dir))


def word_file_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files holding each word: ``word, files``."""
    return words.word_file_frequency(_lines(spark, tables_dir))


def distinct_word_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus totals: ``lines, tokens, words``."""
    return words.corpus_totals(_lines(spark, tables_dir))


def file_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file totals: ``path, lines, tokens, words``."""
    return words.file_totals(_lines(spark, tables_dir))


def file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Words frequent in a file and rare in others: ``path, rank, word, cnt, files, score``."""
    return words.file_keywords(_lines(spark, tables_dir), k)


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that repeat another file's whole content, so as not to count them twice: ``path, kept_path``."""
    return duplicates.duplicate_files(_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct words from a HyperLogLog sketch of ``2**lg_k`` registers: ``est``."""
    return sketches.approx_distinct(words.words(_lines(spark, tables_dir)), "word", lg_k)


def approx_frequent_words(
    spark: SparkSession, tables_dir: str, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Words of at least ``support`` of all occurrences, counts within ``error``: ``word, est_cnt``."""
    return sketches.frequent_items(words.words(_lines(spark, tables_dir)), "word", support, error)


def write_sorted_word_count(lines: DataFrame, output: str) -> None:
    """Count words and write ``(word,cnt)`` lines, most frequent first, to a new folder."""
    write_pairs(words.most_frequent_first(words.word_count(lines)), output)


def sorted_word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The batch job on raw text files: read them, write the sorted counts, return them."""
    write_sorted_word_count(read_lines(spark, input_path, line_sep=None), output_path)
    return read_pairs(spark, output_path)


def sorted_word_count(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the sorted ``(word,cnt)`` lines of the table and read them back: ``word, cnt``.

    ``output`` must not exist; by default a new folder under the work root.
    """
    output = output or new_work_dir(spark, "sorted_word_count")
    write_sorted_word_count(_lines(spark, tables_dir), output)
    return read_pairs(spark, output)
