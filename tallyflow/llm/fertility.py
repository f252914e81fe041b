"""Quality rules for texts: repetition, and how well public tokenizers fit the text.

A tokenizer trained on ordinary writing needs few tokens for ordinary writing.
Junk shows as few characters per token, as many pieces that only single bytes
can spell, and as tokens that repeat more than writing of that length does.
Each script has its own bands for these figures.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.texts import Shared, arrow_schema, mix, read_table, text_rows

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WORDS = 8
CACHED_WORDS = 500_000
BYTES_AT_ONCE = 4 << 20

# Words end at these bytes, which is where bytes.split() splits.
_SPACES = list(b" \t\n\v\f\r")
_SYMBOLS = list(b"#*$%&|<>")


@dataclass(frozen=True)
class Band:
    """What a text of one script may measure.

    ``min_entropy`` gives the least token entropy, in bits, at powers of two of
    the text's number of tokens; between them it is interpolated.
    """

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: tuple[tuple[float, float], ...]


#: Longer texts use more of the vocabulary. Ordinary prose lies above this line at every length.
PROSE_ENTROPY = ((4.0, 3.0), (5.5, 4.4), (6.5, 4.95), (7.5, 5.5), (8.5, 5.9), (9.5, 6.17), (11.0, 6.4), (13.0, 6.65))
#: Where the vocabulary spells most words letter by letter, tokens are as varied as letters are.
LETTER_ENTROPY = ((4.0, 2.6), (6.0, 3.3), (8.0, 3.7), (13.0, 3.8))
#: Characters of Chinese writing are many more, but few of them stand in a short text.
HAN_ENTROPY = ((4.0, 2.8), (6.0, 4.0), (8.0, 4.8), (10.0, 5.3), (13.0, 5.8))

#: By script. Scripts without a band of their own use "Other".
BANDS = {
    "Latin": Band(1.6, 12.0, 0.1, PROSE_ENTROPY),
    "Cyrillic": Band(1.2, 12.0, 0.2, PROSE_ENTROPY),
    "Greek": Band(0.8, 12.0, 0.5, LETTER_ENTROPY),
    "Han": Band(0.4, 4.0, 0.8, HAN_ENTROPY),
    "Other": Band(0.25, 12.0, 0.9, LETTER_ENTROPY),
}
#: First UTF-8 bytes of each script's letters.
_SCRIPTS = {
    "Latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "Cyrillic": [*range(0xD0, 0xD4)],
    "Greek": [0xCD, 0xCE, 0xCF],
    "Han": [*range(0xE3, 0xEA)],
}


def script_of(byte_counts: np.ndarray) -> str:
    """The script of most letters; ``Other`` if there are none of a known one."""
    counts = {name: byte_counts[first].sum() for name, first in _SCRIPTS.items()}
    best = max(counts, key=counts.get)
    return best if counts[best] else "Other"


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file from ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Numbers(dict):
    """Words by number, in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Fertility:
    """Tokens of words under a piece vocabulary with byte fallback and a byte-level one.

    Both vocabularies split at spaces, so each distinct word is encoded once.
    It gets a number, under which arrays hold what is known of it, up to a
    bounded number of words.  The tokenizers are built where they are first used.
    """

    def __init__(self, pieces: bytes, ranks: bytes):
        self._files = pieces, ranks
        self._forget()

    def _forget(self) -> None:
        self._numbers = Numbers()
        self._ids = np.empty(0, np.int32)  # of all words, one after another
        self._begins, self._sizes, self._of_bytes, self._byte_level = (np.empty(0, np.int64) for _ in range(4))

    @cached_property
    def _pieces(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self._files[0])

    @cached_property
    def _is_byte(self) -> np.ndarray:
        return np.array([self._pieces.is_byte(i) for i in range(self._pieces.get_piece_size())])

    @cached_property
    def _bytes(self):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self._files[1].splitlines())}
        return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=table, special_tokens={})

    def number(self, words: list[list[bytes]]) -> np.ndarray:
        """The numbers of the texts' words; words met first are encoded."""
        if len(self._numbers) > CACHED_WORDS:
            self._forget()
        numbers = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(words)), np.int64, sum(map(len, words)))
        new = [w.decode("utf-8", "replace") for w in islice(self._numbers, len(self._sizes), None)]
        if new:
            encoded = self._pieces.encode(new, num_threads=1)
            sizes = np.fromiter(map(len, encoded), np.int64, len(new))
            ids = np.fromiter(chain.from_iterable(encoded), np.int32, sizes.sum())
            begins = np.cumsum(sizes) - sizes
            of_bytes = np.concatenate(([0], np.cumsum(self._is_byte[ids])))
            byte_level = np.fromiter((len(self._bytes.encode_ordinary(" " + w)) for w in new), np.int64, len(new))
            self._begins = np.concatenate((self._begins, begins + len(self._ids)))
            self._ids = np.concatenate((self._ids, ids))
            self._sizes = np.concatenate((self._sizes, sizes))
            self._of_bytes = np.concatenate((self._of_bytes, of_bytes[begins + sizes] - of_bytes[begins]))
            self._byte_level = np.concatenate((self._byte_level, byte_level))
        return numbers

    def measure(self, numbers: np.ndarray, text_of: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: characters per token (of the better vocabulary), byte share, entropy in bits, tokens.

        ``text_of`` has the text of each word and ``chars`` the characters of each text.
        """
        sizes, texts = self._sizes[numbers], len(chars)
        total = lambda figures: np.bincount(text_of, figures, texts)
        tokens = total(sizes)
        at = np.repeat(self._begins[numbers] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        # Equal tokens of a text stand together once sorted; their numbers give its entropy.
        vocabulary = len(self._is_byte)
        found = np.sort(np.repeat(text_of, sizes) * vocabulary + self._ids[at])
        firsts = np.flatnonzero(np.diff(found, prepend=-1))
        counts = np.diff(firsts, append=len(found))
        some = np.maximum(tokens, 1)
        entropy = np.log2(some) - np.bincount(found[firsts] // vocabulary, counts * np.log2(counts), texts) / some
        fewest = np.maximum(np.minimum(tokens, total(self._byte_level[numbers])), 1)
        return chars / fewest, total(self._of_bytes[numbers]) / some, np.maximum(entropy, 0), tokens.astype(np.int64)


def may_repeat(numbers: np.ndarray, text_of: np.ndarray, texts: int, size: int = REPEAT_WORDS) -> np.ndarray:
    """Whether each text may have a window of ``size`` words twice: always where it has, by chance elsewhere."""
    windows, weight = mix(numbers.astype(np.uint64) + np.uint64(1)), np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while width < size:
        windows = mix(windows[:-width] * weight + windows[width:])
        width *= 2
    texts_of = text_of[: len(windows)]
    inside = texts_of == text_of[len(text_of) - len(windows) :]
    windows, texts_of = windows[inside] ^ mix(texts_of[inside].astype(np.uint64)), texts_of[inside]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    found = np.zeros(texts, bool)
    if len(twice):
        found[texts_of[np.isin(windows, twice)]] = True
    return found


def repeated_words(text_words: list, size: int = REPEAT_WORDS) -> int:
    """Words inside windows of ``size`` words that stand twice or more in the text, the first included."""
    windows = list(zip(*(text_words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = upto = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + size - max(i, upto)
            upto = i + size
    return covered


def duplicate_lines(body: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in body.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def fits(band: Band, chars_per_token: float, byte_share: float, entropy: float, tokens: int) -> bool:
    least = np.interp(np.log2(max(tokens, 1)), *zip(*band.min_entropy))
    return bool(
        band.min_chars_per_token <= chars_per_token <= band.max_chars_per_token
        and byte_share <= band.max_byte_share
        and entropy >= least
    )


class Judge:
    """The figures and verdicts of texts, some at a time."""

    def __init__(self, fertility: Fertility, bands: dict[str, Band]):
        self.fertility, self.bands = fertility, bands

    def rows(self, bodies: list[bytes]) -> Iterator[tuple]:
        """A row of figures per text."""
        begin = 0
        while begin < len(bodies):
            end, size = begin + 1, len(bodies[begin])
            while end < len(bodies) and size + len(bodies[end]) <= BYTES_AT_ONCE:
                size += len(bodies[end])
                end += 1
            yield from self._some(bodies[begin:end])
            begin = end

    def _some(self, bodies: list[bytes]) -> Iterator[tuple]:
        byte_counts = np.array([np.bincount(np.frombuffer(body, np.uint8), minlength=256) for body in bodies])
        words = [body.split() for body in bodies]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text_of = np.repeat(np.arange(len(words)), lengths)
        numbers = self.fertility.number(words)
        # Characters start at every byte that does not continue one.
        chars = byte_counts.sum(axis=1) - byte_counts[:, 128:192].sum(axis=1) - byte_counts[:, _SPACES].sum(axis=1)
        figures = zip(*(column.tolist() for column in self.fertility.measure(numbers, text_of, chars)))
        repeats = may_repeat(numbers, text_of, len(words))
        ends = np.cumsum(lengths)
        symbols = byte_counts[:, _SYMBOLS].sum(axis=1).tolist()
        for i, (body, n, measured) in enumerate(zip(bodies, lengths.tolist(), figures)):
            repeated = repeated_words(numbers[ends[i] - n : ends[i]].tolist()) if repeats[i] else 0
            failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
            script = script_of(byte_counts[i])
            kept = not failed and fits(self.bands.get(script, self.bands["Other"]), *measured)
            yield n, int(chars[i]), symbols[i], duplicate_lines(body), repeated, failed, kept, script, *measured


FIGURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, script string, chars_per_token double, byte_share double, token_entropy double, n_tokens long"
)
KEPT = 6


def _judge(docs: DataFrame, bands: dict[str, Band], vocabularies: str | None):
    files = read_vocabulary("piece_bpe_32k.model", vocabularies), read_vocabulary("byte_bpe_multi_50k.tiktoken", vocabularies)
    return Shared(docs.sparkSession, Judge(Fertility(*files), bands))


def measure_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bands: dict[str, Band] = BANDS,
    vocabularies: str | None = None,
) -> DataFrame:
    """Per document row: its id, repetition figures, tokenizer figures and whether it is kept.

    A text fails the base rules with fewer than 20 words or with over 30% of
    its words in repeated windows; of the others, those outside their script's
    band are not kept.  A null or empty text has no words and fails.
    """
    judge = _judge(docs, bands, vocabularies)
    rows = text_rows(docs, id_col, text_col)
    schema = f"{id_col} {rows.schema['id'].dataType.simpleString()}, {FIGURES}"
    types = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                figures = zip(*judge.value.rows(batch["body"].to_pylist()))
                yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(c, t) for c, t in zip(figures, types.types[1:]))], schema=types)

    return rows.mapInArrow(run, schema)


def keep_good(docs: DataFrame, text_col: str = "text", bands: dict[str, Band] = BANDS, vocabularies: str | None = None) -> DataFrame:
    """The rows whose text the quality rules keep, with all their columns."""
    judge = _judge(docs, bands, vocabularies)

    @F.pandas_udf("boolean")
    def kept(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([row[KEPT] for row in judge.value.rows([bytes(t or b"") for t in texts])], dtype="bool")

    return docs.where(kept(F.col(text_col).cast("binary")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality figures and verdict of every document."""
    return measure_quality(read_table(spark, tables_dir, "documents"))
