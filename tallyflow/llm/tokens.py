"""Byte-level BPE: texts to token ids and back, by a transducer built from the merge ranks.

Encoding a byte string by merges has a local rule: a token sequence is the
right one exactly if every two neighbours are what the merges make of their
joined bytes.  So the last token of every prefix follows from the last tokens
of shorter ones, and a finite-state machine over the vocabulary can read bytes
and emit tokens.  A token is emitted once every way to read on agrees on it.
States, transitions and the rule for neighbours are made when first needed and
kept for all texts a worker reads.  The new pieces of many texts are read side by
side, the same byte of all of them at a time.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm.texts import Shared, map_batches, map_rows, read_table, text_rows

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Unicode's White_Space characters, which the split pattern's \s means.
SPACE = r"\t-\r \x85\xa0  -     　"

PART_BYTES = 4096
MAX_CACHED = 200_000
BLOCK_CHARS = 1 << 20  # of the texts whose new pieces are read side by side
SIDE_BY_SIDE = 64  # fewer pieces are faster one by one
MAX_TOGETHER = 50_000  # pieces read at once, which bounds the arrays of a very long text


class Lookup:
    """A function of integers, for arrays of them.

    Results are kept in a table of fixed size, where new ones take the place of older.
    """

    def __init__(self, function: Callable[[int], int], bits: int):
        self._function = function
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(1 << bits, -1, np.int64)
        self._values = np.zeros(1 << bits, np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift
        values = self._values[slots]
        unknown = np.flatnonzero(self._keys[slots] != keys)
        if len(unknown):
            new, places = np.unique(keys[unknown], return_inverse=True)
            values[unknown] = np.array([self._function(key) for key in new.tolist()], np.int64)[places]
            slots, one = np.unique(slots[unknown], return_index=True)
            self._keys[slots] = keys[unknown[one]]
            self._values[slots] = values[unknown[one]]
        return values


class MergeTransducer:
    """Encodes single pieces of a text, reading one byte at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._follow: dict[int, dict[int, bool]] = {}  # by token: which tokens may stand before it
        self._edges: tuple[dict[int, list], dict[int, list]] = ({}, {})
        # A state is the longest end of the bytes read that a token starts with.
        self._states = {b"": 0}
        self._spelled = [b""]
        self._steps: list[dict[int, int]] = [{}]
        self._ending: list[list[tuple[int, int, dict[int, bool]]]] = [[]]
        self._reached = Lookup(self._reach, 18)
        self._apart = Lookup(lambda pair: self._stand_apart((pair >> 32) - 1, pair & 0xFFFFFFFF), 20)

    @cached_property
    def spelling(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def _prefixes(self) -> set[bytes]:
        return {token[:i] for token in self.ranks for i in range(1, len(token) + 1)}

    @cached_property
    def _sizes(self) -> np.ndarray:
        """The bytes of each token."""
        sizes = np.zeros(max(self.spelling) + 1, np.int64)
        sizes[list(self.spelling)] = list(map(len, self.spelling.values()))
        return sizes

    @cached_property
    def _shorter(self) -> np.ndarray:
        """The longest other token that each token ends with, or -1."""
        shorter = np.full(len(self._sizes), -1, np.int64)
        for token, rank in self.ranks.items():
            shorter[rank] = next((self.ranks[token[i:]] for i in range(1, len(token)) if token[i:] in self.ranks), -1)
        return shorter

    def _reach(self, step: int) -> int:
        """The next state and the longest token that ends there, from a state and a byte."""
        state, byte = step >> 8, step & 255
        number = self._steps[state].get(byte)
        if number is None:
            number = self._step(state, byte)
        return number << 32 | self._ending[number][0][1]

    def _step(self, state: int, byte: int) -> int:
        """Make the transition, and the state it leads to if that is new."""
        read = self._spelled[state] + bytes((byte,))
        while read not in self._prefixes:
            read = read[1:]
        number = self._states.setdefault(read, len(self._spelled))
        if number == len(self._spelled):
            self._spelled.append(read)
            self._steps.append({})
            found = [(len(read) - i, self.ranks[read[i:]]) for i in range(len(read)) if read[i:] in self.ranks]
            self._ending.append([(size, token, self._follow.setdefault(token, {})) for size, token in found])
        self._steps[state][byte] = number
        return number

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes this one."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, i = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The pieces that stand at one end of the token while it is merged, each with the rank that ends it."""
        known = self._edges[side].get(token)
        if known is not None:
            return known
        piece, ended = self.spelling[token], 1 << 60
        edge = [(piece, ended)]
        while len(piece) > 1:
            ended = self.ranks[piece]
            piece = self._halves(piece)[side]
            edge.append((piece, ended))
        self._edges[side][token] = edge
        return edge

    def _stand_apart(self, before: int, token: int) -> bool:
        """Whether the merges leave these neighbours apart: nothing joins across while both edges stand."""
        if before < 0:
            return True
        ranks, right_edge = self.ranks, self._edge(token, 0)
        for left, left_ended in self._edge(before, 1):
            for right, right_ended in right_edge:
                joined = ranks.get(left + right)
                if joined is not None and joined < left_ended and joined <= right_ended:
                    return False
        return True

    def _follows(self, before: int, token: int) -> bool:
        apart = self._follow.setdefault(token, {})[before] = self._stand_apart(before, token)
        return apart

    def encode_all(self, pieces: list[bytes]) -> list[bytes]:
        """The tokens of each piece, as 32-bit integers."""
        # Whole tokens need no reading: their length counts as 0.
        lengths = np.fromiter((0 if piece in self.ranks else len(piece) for piece in pieces), np.int64, len(pieces))
        # Few pieces, or the few longest, are not worth an array step for each byte.
        longest = np.partition(lengths, -SIDE_BY_SIDE)[-SIDE_BY_SIDE] if len(pieces) >= SIDE_BY_SIDE else 0
        order = np.argsort(-lengths, kind="stable")
        together = order[(lengths[order] > 0) & (lengths[order] <= longest)]
        tokens = dict(zip(together.tolist(), self._side_by_side([pieces[i] for i in together.tolist()], lengths[together])))
        return [tokens[i] if i in tokens else array("i", self.encode(piece)).tobytes() for i, piece in enumerate(pieces)]

    def _side_by_side(self, pieces: list[bytes], lengths: np.ndarray) -> Iterator[bytes]:
        """As ``encode`` for pieces in order of length, longest first."""
        sizes, shorter = self._sizes, self._shorter
        read = np.frombuffer(b"".join(b"\0" + piece for piece in pieces), np.uint8)  # a place before each piece
        ends = np.cumsum(lengths + 1) - 1
        begins = ends - lengths
        last = np.full(len(read), -1, np.int64)  # by place: the last token of what is read up to there
        states = np.zeros(len(pieces), np.int64)
        for i in range(1, lengths.max(initial=0) + 1):
            going = np.searchsorted(-lengths, -i, "right")
            at = begins[:going] + i
            reached = self._reached(states[:going] << 8 | read[at])
            states, token = reached >> 32, reached & 0xFFFFFFFF
            while len(at):
                last[at] = token
                joined = self._apart(last[at - sizes[token]] + 1 << 32 | token) == 0
                at, token = at[joined], shorter[token[joined]]
                at, token = at[token >= 0], token[token >= 0]
        chosen = np.zeros(len(read), bool)
        at = ends
        while len(at):
            chosen[at] = True
            at = at - sizes[last[at]]
            at = at[last[at] >= 0]
        packed = last[chosen].astype(np.int32).tobytes()
        bounds = 4 * np.cumsum(chosen)[ends]
        return (packed[begin:end] for begin, end in pairwise([0, *bounds.tolist()]))

    def encode(self, piece: bytes) -> Iterator[int]:
        """The tokens; those of a long piece are given on as soon as no further byte can change them."""
        whole = self.ranks.get(piece)
        if whole is not None:
            yield whole
            return
        steps, ending = self._steps, self._ending
        state, tokens, sizes = 0, [-1], [0]  # of each prefix: its last token and that token's size
        for begin in range(0, len(piece), PART_BYTES):
            for byte in piece[begin : begin + PART_BYTES]:
                try:
                    state = steps[state][byte]
                except KeyError:
                    state = self._step(state, byte)
                for size, token, follow in ending[state]:
                    before = tokens[-size]
                    apart = follow.get(before)
                    if apart or apart is None and self._follows(before, token):
                        break
                tokens.append(token)
                sizes.append(size)
            if begin + PART_BYTES < len(piece):
                # A next token starts in the bytes of the state at most; the paths from there meet where all is certain.
                open_ends = set(range(len(tokens) - 1 - len(self._spelled[state]), len(tokens)))
                while len(open_ends) > 1:
                    last = max(open_ends)
                    open_ends.remove(last)
                    open_ends.add(last - sizes[last])
                certain = open_ends.pop()
                yield from self._path(tokens, sizes, certain)
                del tokens[:certain], sizes[:certain]
        yield from self._path(tokens, sizes, len(tokens) - 1)

    @staticmethod
    def _path(tokens: list[int], sizes: list[int], end: int) -> list[int]:
        path = []
        while end > 0:
            path.append(tokens[end])
            end -= sizes[end]
        return path[::-1]


class Tokenizer:
    """Texts to ids and back.  Pieces that repeat are encoded once."""

    def __init__(self, ranks: bytes):
        self._ranks = ranks
        self._known: dict[str, bytes] = {}  # ids as 32-bit integers

    @cached_property
    def transducer(self) -> MergeTransducer:
        return MergeTransducer({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self._ranks.splitlines())})

    @cached_property
    def _split(self) -> Callable[[str], list[str]]:
        """The pieces of a text.

        ``re`` is much faster than ``regex``, but knows no letters and numbers by
        category.  It gets those up to U+FFFF as ranges; texts beyond are left to ``regex``.
        """
        import re

        import regex

        pattern = SPLIT.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]")
        low = "".join(map(chr, range(0x10000)))
        letters, numbers = ("".join(f"{run[0]}-{run[-1]}" for run in regex.findall(category, low)) for category in (r"\p{L}+", r"\p{N}+"))
        ranges = pattern.replace(r"\p{L}\p{N}", letters + numbers).replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{numbers}]")
        find_low, find_any, high = re.compile(ranges).findall, regex.compile(pattern).findall, re.compile("[\U00010000-\U0010ffff]").search
        return lambda text: find_low(text) if text.isascii() or not high(text) else find_any(text)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        block, chars = [], 0
        for text in texts:
            block.append(self._split(text))
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, chars = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[list[str]]) -> Iterator[np.ndarray]:
        known = self._known
        if len(known) > MAX_CACHED:
            known.clear()
        for new in batched(set().union(*block).difference(known), MAX_TOGETHER):
            known.update(zip(new, self.transducer.encode_all([piece.encode() for piece in new])))
        for pieces in block:
            yield np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32)

    def decode(self, ids: Iterable[int], block: int = 4096) -> Iterator[str]:
        """The text in parts, while ids arrive.

        A decoder state carries the bytes of a character that is cut between
        tokens.  Bytes that are no UTF-8 become U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for part in batched(ids, block):
            yield decoder.decode(b"".join(map(self.transducer.spelling.__getitem__, part)))
        yield decoder.decode(b"", final=True)


def tokenizer(spark: SparkSession, ranks_path: str | None = None):
    """A broadcast tokenizer of a rank file, by default the multilingual one in ``TOKENIZER_DIR``."""
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return Shared(spark, Tokenizer(f.read()))


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """Per document row: its id and ``ids``.  A null or empty text has none."""
    coder = tokenizer(docs.sparkSession, ranks_path)
    rows = text_rows(docs, id_col, text_col)

    def start():
        encode = coder.value.encode
        return lambda doc_ids, bodies: zip(doc_ids, encode(body.decode("utf-8", "replace") for body in bodies))

    return map_batches(rows, start, f"{id_col} {rows.schema['id'].dataType.simpleString()}, ids array<int>")


def decode_ids(tokens: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", ranks_path: str | None = None) -> DataFrame:
    """Per row: its id and the ``text`` its ids spell.  Null ids spell an empty text."""
    coder = tokenizer(tokens.sparkSession, ranks_path)
    rows = tokens.selectExpr(f"`{id_col}` AS id", f"`{ids_col}` AS ids")

    def start():
        decode = coder.value.decode
        return lambda doc_id, ids: (doc_id, "".join(decode(ids or [])))

    return map_rows(rows, start, f"{id_col} {rows.schema['id'].dataType.simpleString()}, text string")


def round_trip(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """Encode every text and decode the ids again.

    Per document row: its id, ``ids``, their number, and digests of the ids (as
    little-endian 32-bit integers) and of the decoded text, which show that
    nothing was lost.  A null or empty text has no tokens.
    """
    coder = tokenizer(docs.sparkSession, ranks_path)
    rows = text_rows(docs, id_col, text_col)

    def start():
        coding = coder.value

        def coded(doc_ids, bodies):
            for doc_id, ids in zip(doc_ids, coding.encode(body.decode("utf-8", "replace") for body in bodies)):
                decoded = hashlib.sha256()
                for part in coding.decode(ids.tolist()):
                    decoded.update(part.encode())
                yield doc_id, ids, len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), decoded.hexdigest()

        return coded

    return map_batches(rows, start, f"{id_col} {rows.schema['id'].dataType.simpleString()}, ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, with digests that show the ids and the exact round trip."""
    return round_trip(read_table(spark, tables_dir, "documents")).drop("ids")
