"""Caller-defined state per key across micro-batches.

``applyInPandasWithState`` calls a Python function once per key that has new
rows in a batch, with the key's stored state, and emits what it returns; keys
without new rows are neither called nor emitted.  The rows of a key arrive as
an iterator of Arrow batches, so a busy key never has to fit in memory at
once.  To keep a busy key from also costing one task all its rows, each
input partition is first reduced to one partial row per key (``mapInPandas``,
no shuffle), and the state function merges partials.

``source_activity`` is the example the jobs use: per socket source, the lines
seen and the first and last arrival.  Times are kept as microseconds since the
epoch, which no time zone of a worker can shift.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Functions here run in Python workers; ship them with the job so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Makes one value of two.
Rule = Callable[[float, float], float]

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("first_received", T.LongType()),
        T.StructField("last_received", T.LongType()),
    ]
)
ACTIVITY_STATE = T.StructType(
    [
        T.StructField("lines", T.LongType()),
        T.StructField("first_received", T.LongType()),
        T.StructField("last_received", T.LongType()),
    ]
)


def _partial_activity(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = []
    for pdf in batches:
        if len(pdf):
            parts.append(
                pdf.groupby("source", dropna=False).agg(
                    lines=("received", "size"),
                    first_received=("received", "min"),
                    last_received=("received", "max"),
                )
            )
    if not parts:
        return
    merged = pd.concat(parts).groupby(level=0, dropna=False).agg(
        lines=("lines", "sum"), first_received=("first_received", "min"), last_received=("last_received", "max")
    )
    yield merged.reset_index()[["source", "lines", "first_received", "last_received"]]


def _update_activity(key: tuple, partials: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        lines, first, last = state.get
    else:
        lines, first, last = 0, None, None
    for pdf in partials:
        lines += int(pdf["lines"].sum())
        lo, hi = int(pdf["first_received"].min()), int(pdf["last_received"].max())
        first = lo if first is None else min(first, lo)
        last = hi if last is None else max(last, hi)
    state.update((int(lines), first, last))
    yield pd.DataFrame(
        {"source": [key[0]], "lines": [int(lines)], "first_received": [first], "last_received": [last]}
    )


def source_activity(lines: DataFrame) -> DataFrame:
    """Per source: ``source, lines, first_received, last_received``, kept forever.

    Run in ``update`` mode: each batch emits only sources with new lines.
    """
    partial = lines.select("source", F.unix_micros(F.col("received").cast("timestamp")).alias("received")).mapInPandas(
        _partial_activity, "source string, lines long, first_received long, last_received long"
    )
    activity = partial.groupBy("source").applyInPandasWithState(
        _update_activity, ACTIVITY_SCHEMA, ACTIVITY_STATE, "update", GroupStateTimeout.NoTimeout
    )
    return activity.select(
        "source",
        "lines",
        F.timestamp_micros("first_received").alias("first_received"),
        F.timestamp_micros("last_received").alias("last_received"),
    )


def fold_by_key(
    rows: DataFrame,
    keys,
    update,
    output_schema: T.StructType,
    state_schema: T.StructType,
    mode: str = "update",
) -> DataFrame:
    """Run a caller's ``update(key, batches, state)`` per key with new rows.

    ``update`` receives the key tuple, an iterator of pandas DataFrames (the
    key's rows of this micro-batch, in Arrow batches) and its ``GroupState``,
    and yields output DataFrames matching ``output_schema``.  State never
    times out.  Reduce rows per partition first (as ``partial_counts`` does)
    when one key may hold a large share of them.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.groupBy(*keys).applyInPandasWithState(
        update, output_schema, state_schema, mode, GroupStateTimeout.NoTimeout
    )


def _partial_counter(key: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for pdf in batches:
            counts = pdf[key].value_counts(dropna=False)
            total = counts if total is None else total.add(counts, fill_value=0)
        if total is not None:
            yield pd.DataFrame({key: list(total.index), "n": total.to_numpy(dtype="int64")})

    return run


def partial_counts(rows: DataFrame, key: str) -> DataFrame:
    """Rows per ``key`` within each input partition (no shuffle): ``key, n``."""
    return rows.select(key).mapInPandas(_partial_counter(key), f"{key} string, n long")


def combine_by_key(rows: DataFrame, keys: Sequence[str], value: str, rules: Mapping[str, Rule]) -> DataFrame:
    """Per key, the values combined by each rule: ``*keys`` and a column per rule.

    A rule makes one value of two, such as ``operator.add`` or ``max``; values
    reach it in no certain order and already combined in part.  Each input
    partition combines its own values first, so a busy key sends one row from
    each.  Run in ``update`` mode; only what is combined so far is kept.
    """
    keys, names = list(keys), list(rules)
    key_types = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    columns = f"{key_types}, " + ", ".join(f"{n} double" for n in names)

    def partly(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        so_far: dict[tuple, list] = {}
        for pdf in batches:
            for *key, x in zip(*(pdf[c].tolist() for c in (*keys, value))):
                old = so_far.get(tuple(key))
                so_far[tuple(key)] = [x] * len(names) if old is None else [rule(a, x) for rule, a in zip(rules.values(), old)]
        if so_far:
            yield pd.DataFrame([(*key, *combined) for key, combined in so_far.items()], columns=[*keys, *names])

    def update(key: tuple, partials: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        combined = state.get if state.exists else None
        for pdf in partials:
            # Not itertuples: it makes a class per frame, which costs more than combining a key's few rows.
            for part in zip(*(pdf[n].tolist() for n in names)):
                combined = part if combined is None else tuple(rule(a, b) for rule, a, b in zip(rules.values(), combined, part))
        state.update(tuple(map(float, combined)))
        yield pd.DataFrame([(*key, *combined)], columns=[*keys, *names])

    partial = rows.select(*keys, value).mapInPandas(partly, columns)
    output = T.StructType.fromDDL(columns)
    return fold_by_key(partial, keys, update, output, T.StructType([output[n] for n in names]))


_TOTAL_STATE = T.StructType([T.StructField("cnt", T.LongType())])


def _add_to_total(key: tuple, partials: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    total = state.get[0] if state.exists else 0
    for pdf in partials:
        total += int(pdf["n"].sum())
    state.update((total,))
    yield pd.DataFrame({"word": [key[0]], "cnt": [total]})


def running_word_totals_with_state(words: DataFrame) -> DataFrame:
    """Running ``word, cnt`` kept by a Python state function (``update`` mode).

    The same totals as the built-in streaming count; it shows how a caller
    plugs in its own update rule.
    """
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])
    return fold_by_key(partial_counts(words, "word"), "word", _add_to_total, schema, _TOTAL_STATE)
