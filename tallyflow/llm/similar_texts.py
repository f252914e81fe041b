"""Groups of near-duplicate documents: an exact join on shared word shingles.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  The join never compares all pairs:

1. Most shingles stand in one document only.  A document with more than a
   fifth of such shingles can have no link and leaves at once.
2. Documents with equal sets form one class, which one of them represents.
3. Representatives are put into groups by their least shared shingle, so
   similar ones mostly meet.  The token-group matrix holds, for each group, the union of its members'
   rarest shingles.  A document's overlap with such a union is at least its
   overlap with any member, so only groups with enough overlap are opened.
4. In an opened group, every document outside the largest cluster is compared
   with all others, which finds every link that joins clusters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.components import connected_components, stored
from tallyflow.llm.shared_keys import in_blocks, joined_blocks, look_up, read_answer, shared_keys, short
from tallyflow.llm.texts import arrow_schema, combine, read_table, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: A group with more rows is compared in parts of this size, each part with each other.
PART_ROWS = 4000


def shingles(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the distinct shingles of each text, and the text's number for each, sorted by text and key.

    A-Z are lower-cased; words end at ASCII white space.  Fewer than five words
    are one shingle; a text without words has none.
    """
    texts = [b" ".join(body.lower().split()) for body in bodies]
    filled = [i for i, text in enumerate(texts) if text]
    if not filled:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    data = np.frombuffer(b" ".join(texts[i] for i in filled), np.uint8)
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
    counts = np.fromiter((texts[i].count(b" ") + 1 for i in filled), np.int64, len(filled))
    last = np.repeat(np.cumsum(counts), counts) - 1
    word = np.arange(len(starts))
    first = np.repeat(np.cumsum(counts) - counts, counts)
    whole = (word + SHINGLE_WORDS - 1 <= last) | (word == first)
    word = word[whole]
    spelled = word_hashes(data, starts, ends)
    keys = spelled[word]
    for following in range(1, SHINGLE_WORDS):
        there = word + following
        inside = there <= last[word]
        keys[inside] = combine(keys[inside], spelled[there[inside]])
    owner = np.repeat(np.array(filled), counts)[word]
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], owner[new]


def least_overlap(n: np.ndarray) -> np.ndarray:
    """Shingles that a set of ``n`` must share with any set it is linked to."""
    return -(-n * MIN_PERCENT // 100)


def least_seen(n: np.ndarray) -> np.ndarray:
    """Of these, how many must be seen among the rarest before a group is opened."""
    return 1 + n // 20


def _candidates(schema: str):
    types = arrow_schema(schema)

    def make(docs: pa.Table, answer: pa.Table) -> pa.Table:
        """Each document's set size, and for those that can have a link the shared and the rarest shingles."""
        known, copies = read_answer(answer)
        keys, owner = shingles(docs["body"].to_pylist())
        elsewhere = look_up(short(keys), known, copies)
        order = np.argsort(keys, kind="stable")
        again = np.zeros(len(keys), bool)
        equal = keys[order[1:]] == keys[order[:-1]]
        again[order[1:]] = equal
        again[order[:-1]] |= equal
        shared = again | (elsewhere > 0)
        sizes = np.bincount(owner, minlength=docs.num_rows)
        linked = np.bincount(owner[shared], minlength=docs.num_rows)
        ends = np.cumsum(sizes)
        set_keys, sets, rare = [], [], []
        for i, (n, found, end) in enumerate(zip(sizes.tolist(), linked.tolist(), ends.tolist())):
            if not n or 100 * found < MIN_PERCENT * n:
                set_keys.append(None), sets.append(None), rare.append(None)
                continue
            own, mask = keys[end - n : end], shared[end - n : end]
            held, spread = own[mask], elsewhere[end - n : end][mask]
            ahead = int(n - least_overlap(n) + least_seen(n)) - (n - found)
            rarest = np.lexsort((held, spread))[: max(ahead, 0)]
            set_keys.append(int(own.sum(dtype=np.uint64).view(np.int64)))
            sets.append(held.view(np.int64))
            rare.append(held[rarest].view(np.int64))
        return pa.table([docs["id"], sizes, set_keys, sets, rare], schema=types)

    return make


def _clusters(kind: str):
    types = arrow_schema(f"a {kind}, b {kind}")

    def make(table: pa.Table) -> pa.Table:
        """Links that join all documents of an opened group that are connected in it."""
        ids, n = table["id"].to_pylist(), table["n"].to_numpy()
        sets = table["shingles"].combine_chunks()
        flat, begins = sets.flatten().to_numpy(), sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
        values, flat = np.unique(flat, return_inverse=True)
        central = np.add.reduceat(np.bincount(flat)[flat], begins) / n
        ends = np.append(begins[1:], len(flat))
        cluster = np.arange(len(ids))
        main = None
        for row in np.argsort(-central, kind="stable").tolist():
            if main is not None and cluster[row] == cluster[main]:
                continue
            has = np.zeros(len(values), bool)
            has[flat[begins[row] : ends[row]]] = True
            common = np.add.reduceat(has[flat], begins, dtype=np.int64)
            near = 100 * common >= MIN_PERCENT * (n[row] + n - common)
            near[row] = True
            joined = np.unique(cluster[near])
            cluster[np.isin(cluster, joined)] = cluster[main] if main is not None and cluster[main] in joined else joined[0]
            main = row if main is None else main
        least: dict[int, object] = {}
        for doc, number in zip(ids, cluster.tolist()):
            least[number] = min(doc, least.get(number, doc))
        pairs = {(doc, least[number]) for doc, number in zip(ids, cluster.tolist()) if doc != least[number]}
        return pa.table([[a for a, _ in pairs], [b for _, b in pairs]], schema=types)

    return make


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document row: its id, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    A text without words is linked with nothing.  Rows of one id share their
    links; a null id has the component null.
    """
    rows, blocks = in_blocks(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    answers = shared_keys(rows, blocks, lambda table: shingles(table["body"].to_pylist())[0])
    schema = f"id {kind}, n long, set_key long, shingles array<long>, rare array<long>"
    sets = stored(joined_blocks(rows, answers, _candidates(schema), schema), "shingles")

    open_sets = sets.where("set_key IS NOT NULL AND id IS NOT NULL")
    first = open_sets.groupBy("set_key", "n").agg(F.min("id").alias("first"))
    copies = open_sets.select("id", "set_key", "n").join(first, ["set_key", "n"]).where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    one_each = open_sets.join(first.select(F.col("first").alias("id"), "set_key", "n"), ["id", "set_key", "n"], "left_semi")
    one_each = one_each.select("id", "n", F.array_min("shingles").alias("home"), "shingles", "rare")

    sizes = one_each.groupBy("home").agg(F.count("*").alias("members"))
    seen = one_each.select("id", "n", "home", F.explode("rare").alias("shingle"))
    matrix = seen.select("shingle", F.col("home").alias("visited")).distinct().join(sizes.withColumnRenamed("home", "visited"), "visited")
    own = sizes.withColumnRenamed("members", "own_members")
    visits = (
        seen.join(own, "home")
        .join(matrix, "shingle")
        .where("struct(members, visited) > struct(own_members, home)")
        .groupBy("id", "n", "visited")
        .agg(F.count("*").alias("overlap"))
        .where(F.expr(f"overlap >= 1 + (n * {MIN_PERCENT} + 99) div 100 div 20"))
        .select("id", F.col("visited").alias("opened"))
    )
    places = stored(one_each.select("id", F.col("home").alias("opened")).unionAll(visits), "groups")
    parts = places.groupBy("opened").agg(F.count("*").alias("rows")).where("rows > 1").withColumn("parts", F.expr(f"(rows + {PART_ROWS - 1}) div {PART_ROWS}"))
    dealt = (
        places.join(parts, "opened")
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("id", "opened", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    compared = dealt.join(one_each.select("id", "n", "shingles"), "id").groupBy("opened", "low", "high")
    links = compared.applyInArrow(_clusters(kind), f"a {kind}, b {kind}")
    components = connected_components(links.unionAll(copies))
    return sets.join(components, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those linked to one of smaller id, with all their columns."""
    extra = near_duplicates(docs, id_col, text_col).where(F.col("component_id") < F.col(id_col)).select(id_col)
    return docs.join(extra, id_col, "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
