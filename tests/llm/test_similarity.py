"""Near-duplicate groups, repeated text and evaluation passages, against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.llm import contamination, repeats, shared_keys, similar_texts, texts
from tallyflow.llm.components import connected_components


def small_blocks(monkeypatch, module, size):
    monkeypatch.setattr(module, "in_blocks", lambda docs, id_col, text_col: shared_keys.in_blocks(docs, id_col, text_col, size))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


ODD_TEXTS = [(2000, None), (2001, ""), (2002, " \n"), (2003, "a b"), (2004, "A  b"), (None, "a b"), (2003, "a b")]


def edited_copies(seed):
    rng = random.Random(seed)
    vocabulary = [f"W{i}" for i in range(60)]
    rows = []
    for _ in range(20):
        base = rng.choices(vocabulary, k=rng.randrange(1, 160))
        for _ in range(rng.randrange(1, 20)):
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows) * 37 % 1009, rng.choice([" ", "\n", "  "]).join(words)))
    return rows


def brute_groups(rows):
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


@pytest.mark.parametrize(("block_bytes", "part_rows"), [(4 << 20, 4000), (3000, 5)])
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, block_bytes, part_rows):
    small_blocks(monkeypatch, similar_texts, block_bytes)
    monkeypatch.setattr(similar_texts, "PART_ROWS", part_rows)
    rows = edited_copies(block_bytes)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.near_duplicates(documents(spark, rows)).collect()}
    assert got == brute_groups(rows)


def test_near_duplicates_of_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("id", F.lit("x")).withColumn("n", F.lit(1)).withColumn("component", F.lit(2))
    got = sorted((tuple(r) for r in similar_texts.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(2000, 0, 2000), (2001, 0, 2001), (2002, 0, 2002), (2003, 1, 2003), (2003, 1, 2003), (2004, 1, 2003), (None, 1, None)], key=str)
    kept = similar_texts.keep_one_each(docs)
    assert kept.columns == docs.columns and 2004 not in {r.doc_id for r in kept.collect()}
    assert similar_texts.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == dict.fromkeys(range(1, 61), 1)


def brute_repeats(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for start in range(len(body) - 99):
            if body[start : start + 100] in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(body[start : start + 100])
        spans = sum(1 for before, now in zip(b"\0" + gone, gone) if now and not before)
        out[doc] = (len(body), sum(gone), spans, bytes(b for b, g in zip(body, gone) if not g))
    return out


@pytest.mark.parametrize("block_bytes", [4 << 20, 2000])
def test_repeated_text_matches_brute_force(spark, monkeypatch, block_bytes):
    small_blocks(monkeypatch, repeats, block_bytes)
    rng = random.Random(block_bytes)
    passages = ["".join(rng.choices("abcdefgh é", k=rng.randrange(50, 600))) for _ in range(6)]
    rows = [
        (i * 7 % 101, "".join(p[rng.randrange(len(p)) :][: rng.randrange(300)] for p in rng.choices(passages, k=3)) + "xyz"[i % 3] * (i % 40))
        for i in range(100)
    ]
    rows += [(501, ""), (502, "ab" * 300), (503, passages[0]), (504, passages[0])]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(documents(spark, rows)).collect()}
    assert got == brute_repeats(rows)


def test_a_common_line_is_spread_over_buckets(spark, monkeypatch):
    small_blocks(monkeypatch, repeats, 2000)
    monkeypatch.setattr(repeats, "COUNTED_ONE_IN", 2)
    rng = random.Random(3)
    other = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(120, 160)))
    line, passage = "All rights reserved, whatever they may be, by whoever holds them.", other()
    rows = [(i, other() + line + other() + (passage if i % 3 else "")) for i in range(200)]
    largest = []

    def measured(frame, function, schema):
        if function is repeats._resolve:
            largest.append(frame._df.groupBy("bucket").agg(F.sum(F.length("text")).alias("n")).agg(F.max("n"), F.sum("n")).first())

    grouped = type(spark.range(1).groupBy("id"))
    apply = grouped.applyInArrow
    monkeypatch.setattr(grouped, "applyInArrow", lambda frame, function, schema: measured(frame, function, schema) or apply(frame, function, schema))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(documents(spark, rows)).collect()}
    assert got == brute_repeats(rows)
    most, total = largest[0]
    assert most < total / 8


@pytest.mark.parametrize("kinds", [1, 2, 50, 2**60])
def test_the_bytes_decide_which_starts_are_equal(kinds):
    rng = random.Random(kinds)
    passages = ["".join(rng.choices("ab", k=rng.randrange(90, 300))) for _ in range(5)]
    text = "".join(rng.choices(passages, k=30)).encode()
    places = [i for i in range(len(text) - 99) if rng.random() < 0.95]
    strings = [text[i : i + 100] for i in places]
    keys = np.array([hash(s) % kinds for s in strings], np.uint64)
    later = repeats._later_of_equal_text(np.frombuffer(text, np.uint8), np.array(places), keys)
    assert later.tolist() == [s in strings[:i] for i, s in enumerate(strings)]


def test_repeated_text_of_odd_rows(spark):
    long = "0123456789" * 12 + "end"
    rows = [(1, None), (2, ""), (3, long), (3, long), (None, long)]
    got = sorted((r.doc_id or 99, r.n_bytes) for r in repeats.remove_repeats(documents(spark, rows)).collect())
    assert got == [(1, 0), (2, 0), (3, 123), (3, 123), (99, 123)]
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def brute_passages(docs, items, size):
    windows = {}
    for item, text in items:
        words = contamination.words((text or "").encode())
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        words = contamination.words((text or "").encode())
        hit, found = set(), set()
        for window, held in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= held
        out[doc] = (len(words), len(hit), tuple(sorted(found)))
    return out


@pytest.mark.parametrize("block_bytes", [4_000_000, 200])
def test_passages_match_brute_force(spark, block_bytes):
    rng = random.Random(3)
    vocabulary = ["a", "B", "c1", "é", "d"]
    text = lambda most: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randrange(most)))
    items = [(i, text(12)) for i in range(30)] + [(30, None), (31, "... !"), (3, "d d d d d a")]
    items = [(i, t) for i, t in items if t is None or len(contamination.words(t.encode())) != 1]
    docs = [(i, text(60)) for i in range(60)] + [(60, None), (61, "")]
    found = contamination.find_passages(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string"), window=5, block_bytes=block_bytes)
    got = {r.doc_id: (r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in contamination.judge(found).collect()}
    assert got == brute_passages(docs, items, 5)


def test_contaminated_documents_go_and_passages_are_cut(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    filler = " ".join(f"f{i}" for i in range(400))
    docs = documents(spark, [(1, f"x {passage.upper()}, y"), (2, "x y"), (3, f"{filler} {passage} {filler}"), (4, None)])
    assert sorted(r.doc_id for r in contamination.remove_contaminated(docs, items).collect()) == [2, 3, 4]
    cut = {r.doc_id: r.text for r in contamination.cut_passages(docs, items).collect()}
    assert cut == {1: "x , y", 2: "x y", 3: f"{filler}  {filler}", 4: None}


def test_words_of_two_letters_in_intricate_orders_stay_apart(spark):
    # Made up for the test: sequences that sums of powers cannot tell apart.
    order = ["a"]
    for _ in range(11):
        order += ["b" if letter == "a" else "a" for letter in order]
    word = "".join(order)
    swapped = word.translate(str.maketrans("ab", "ba"))
    pairs = [word, swapped, word[:100], swapped[:100], "x " * 4 + word, "x " * 4 + swapped]
    assert [r.component_id for r in similar_texts.near_duplicates(documents(spark, list(enumerate(pairs)))).orderBy("doc_id").collect()] == list(range(6))


def test_words_hash_by_their_letters_alone():
    rng = random.Random(6)
    spelled = [bytes(rng.choices(b"ab\x00", k=rng.choice([1, 2, 7, 8, 9, 16, 17, 127, 128, 129, 400]))) for _ in range(3000)]
    data, ends = np.frombuffer(b" ".join(spelled), np.uint8), np.cumsum([len(w) + 1 for w in spelled]) - 1
    hashes = texts.word_hashes(data, ends - [len(w) for w in spelled], ends).tolist()
    assert len(set(zip(spelled, hashes))) == len(set(spelled)) == len(set(hashes))


@pytest.mark.parametrize("blocks", [1, 2, 3, 1000, 2**24, 2**30 + 5])
def test_key_ranges_of_any_number_of_blocks(blocks):
    keys = np.sort(np.random.default_rng(1).integers(0, 2**shared_keys.KEY_BITS, 10_000, dtype=np.uint64))
    ranges = shared_keys.range_of(keys, blocks)
    assert ranges.max() < blocks and (np.diff(ranges.astype(np.int64)) >= 0).all()
    assert blocks < 4 or ranges.max() > blocks / 4


@pytest.mark.parametrize("block_bytes", [4_000_000, 20])
def test_repeated_rows_stay_apart_with_any_number_of_blocks(spark, block_bytes):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (1, "x"), (None, None), (None, None)], "doc_id long, text string").withColumns(
        {c: F.lit("x") for c in ("id", "body", "spans", "items", "rows", "copy", "item_id")}
    )
    items = spark.createDataFrame([(i, t) for i, t in enumerate(["b c", "c d", "b c d", "q", None])], "item_id long, text string")
    found = contamination.find_passages(docs, items, window=2, block_bytes=block_bytes)
    got = sorted((str(r.doc_id), r.n_words, r.n_hit, len(r["items"])) for r in contamination.judge(found).collect())
    assert got == [("1", 1, 0, 0), ("1", 4, 3, 3), ("1", 4, 3, 3), ("None", 0, 0, 0), ("None", 0, 0, 0)]
    assert contamination.find_passages(docs.limit(0), items, block_bytes=block_bytes).count() == 0
