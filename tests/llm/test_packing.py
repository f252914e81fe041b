"""Packing: every token has one place, and sequences are as full as brute force makes them."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyflow.llm import packing

ODD_TEXTS = [None, "", " ", "a", "  a  b\n\n c \n", "it's  we'll\tx\r\n y ", "日本語 　テキスト ½²", "\x1c\x1d a\x1c\x85\xa0 b", "<|endoftext|> x", "tree " * 9000, "y" * 5000]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_every_document_is_packed_whole(spark, reference):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choices(["a ", "bc", " ", "\n", "é", "'s", " 12", "\t", "!", "river"], k=rng.randrange(200))) for _ in range(300)]
    capacity = 64
    packed = packing.pack(documents(spark, texts).repartition(5), capacity).cache()
    pieces = defaultdict(list)
    for r in packed.orderBy("doc_id", "piece").collect():
        pieces[r.doc_id].append(r)
    sequences = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    for doc_id, text in enumerate(texts):
        ids, own = reference(text), pieces[doc_id]
        assert [t for r in own for t in r.ids] == ids
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == capacity for r in own[1:])
        for r in own:
            assert r.ids == ids[r.start : r.start + r.length] == sequences[r.sequence_id][r.offset : r.offset + r.length]
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    assert all(len(ids) <= capacity for ids in sequences.values())
    assert sum(map(len, sequences.values())) == sum(len(reference(t)) for t in texts)


def best_fit(lengths, capacity):
    """One piece at a time, longest first, where it leaves the least room."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(60))
def test_plan_equals_best_fit_piece_by_piece(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 30, 100])
    counts = {length: rng.randrange(1, 40) for length in range(1, capacity + 1) if rng.random() < 0.4}
    plan = packing.Plan(counts, capacity)
    used = defaultdict(list)
    for length, number in counts.items():
        sequence, offset = plan.places(np.full(number, length), np.arange(number))
        for s, o in zip(sequence.tolist(), offset.tolist()):
            used[s].append((o, o + length))
    for spans in used.values():
        spans.sort()
        assert [start for start, _ in spans] == [0] + [end for _, end in spans[:-1]]
    assert set(used) == set(range(plan.sequences))
    assert sorted(capacity - spans[-1][1] for spans in used.values()) == best_fit([n for n, c in counts.items() for _ in range(c)], capacity)


def test_plan_of_many_equal_pieces_is_small():
    counts = {length: 10**9 for length in range(1, 2049)}
    plan = packing.Plan(counts, 2048)
    assert plan._runs.shape[1] < 10_000
    assert plan.sequences <= 1.001 * sum(n * c for n, c in counts.items()) / 2048 + 1


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    clashing = {name: F.lit("x") for name in ("id", "body", "piece", "length", "task", "rank", "sequence_id", "ids")}
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string").withColumns(clashing)
    rows = packing.pack(docs).collect()
    assert sorted((str(r.doc_id), r.length) for r in rows) == [("1", 3), ("1", 3), ("None", 1)]
    assert {r.sequence_id for r in rows} == {0} and sorted(r.offset for r in rows) == [0, 3, 6]
    assert packing.pack(docs.limit(0)).count() == 0
