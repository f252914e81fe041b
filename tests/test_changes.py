"""JSON change records: parsing rules, filters, counts and the current-state merge.

Expected results come from a brute-force parser built on Python's ``json``
module with the same rules, run over the whole change topic.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import os
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyflow.functions.changes import CHANGE_FIELDS
from tallyflow.operators import changes
from tallyflow.plans import changes as plans
from tallyflow.sinks.versioned import read_all

DAY = dt.date(2024, 1, 15)
BASE = {"databaseName": "ads", "tableName": "visits", "msgType": "I", "imageTime": "2024-01-15 09:47:03"}


def with_(**kw):
    rec = dict(BASE)
    for k, v in kw.items():
        if v is None:
            rec.pop(k, None)
        else:
            rec[k] = v
    return json.dumps(rec)


# Change messages made up for the test: 14 variations of one record.
FIXTURE_MESSAGES = [
    (with_(), True),
    (with_(), True),
    (with_(imageTime="2024-01-15 00:00:00"), True),
    (with_(imageTime="2024-01-15junk"), True),
    (with_(imageTime="2024-01-14 23:59:59"), False),
    (with_(msgType="U"), False),
    (with_(msgType="i"), False),
    (with_(databaseName="other"), False),
    (with_(tableName=None), False),
    (with_(imageTime=None), False),
    (with_(imageTime="2024"), False),
    ("{bad", False),
    ("", False),
    ("[]", False),
]


def records_df(spark, values, topic="visit_changes"):
    rows = [
        (topic, 0, i, dt.datetime(2024, 1, 15, 0, 0, i % 60, tzinfo=dt.timezone.utc), 0, None,
         None if v is None else (v.encode("utf-8") if isinstance(v, str) else v))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(
        rows,
        "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary, value binary",
    )


def test_fixture_count(spark):
    df = records_df(spark, [m for m, _ in FIXTURE_MESSAGES])
    got = changes.today_inserts(df, DAY).collect()
    assert [(r.as_of, r.cnt) for r in got] == [(DAY, 4)]
    assert changes.today_inserts(df, dt.date(2030, 1, 1)).count() == 0


# Messages made up for the test, each with whether it is one JSON object.
PARSE_CASES = [
    ('{"msgType":"I"}', True),
    ('  {"msgType":"I"}\n', True),
    ('{\n  "msgType": "I",\n  "age": 3\n}', True),
    ('{"msgType":"I"}}', False),
    ('{"msgType":"I"} x', False),
    ('{"msgType":"I"},{"a":1}', False),
    ('{"msgType":"I"}]', False),
    ('{"msgType":"I"}]{"a":1}', False),
    ('{"msgType":"I"} ]\n{"a":[1]}', False),
    ('{"msgType":"I","x":[{"b":1}]}', True),
    ('{"msgType":"I","x":"}]"}', True),
    ('[{"msgType":"I"}]', False),
    ("[]", False),
    ("null", False),
    ('"text"', False),
    ("5", False),
    ("", False),
    ("   ", False),
    ("visit ok EQ0001", False),
    ('{"msgType":"I","imageTime":"2025-05-05 14', False),
    ("{'msgType':'I'}", False),
    ('{"age":NaN}', False),
    ("{}", True),
    (None, False),
]


def test_only_whole_json_objects_parse(spark):
    df = records_df(spark, [m for m, _ in PARSE_CASES])
    got = {r.offset: r.parsed_ok for r in changes.change_messages(df).collect()}
    assert [got[i] for i in range(len(PARSE_CASES))] == [ok for _, ok in PARSE_CASES]
    reasons = {r.offset: r.reason for r in changes.malformed_messages(df).collect()}
    assert reasons[len(PARSE_CASES) - 1] == "null_value"
    assert all(reasons[i] == "not_json_object" for i, (m, ok) in enumerate(PARSE_CASES) if not ok and m is not None)


def test_field_rules(spark):
    # A record made up for the test: repeated name, text number, nested object, escapes.
    msg = (
        '{"msgType":"U","msgType":"I","age":"29","star":4,"id":2025050500004765,'
        '"sex":"\\u5973","shopId":12,"personIds":"[]","repeats":[1, 2],"extra":{"a":1},'
        '"resideTime":3000000000,"type":2.5,"advertiserId":null}'
    )
    df = records_df(spark, [msg])
    row = changes.parsed_records(df).collect()[0]
    assert row.msgType == "I" and row.age is None and row.star == 4 and row.id == 2025050500004765
    assert row.sex == "女" and row.shopId == "12" and row.personIds == "[]" and row.repeats == "[1,2]"
    assert row.resideTime is None and row.type is None and row.advertiserId is None
    errors = {(r.field, r.raw) for r in changes.field_type_errors(df).collect()}
    assert ("age", '"29"') in errors and ("resideTime", "3000000000") in errors
    assert {f for f, _ in errors} == {"age", "resideTime", "type"}


def test_parse_is_one_json_pass(spark, sf001):
    plan = plans.change_filter(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "Python" not in plan


# ---------------------------------------------------------------- brute force


def _reject(x):
    raise ValueError(x)


def py_parse(b):
    if b is None:
        return None
    try:
        o = json.loads(bytes(b).decode("utf-8", "replace"), parse_constant=_reject)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def py_typed(o):
    out = {}
    for name, t in CHANGE_FIELDS:
        x = o.get(name)
        kind = t.simpleString()
        if x is None:
            out[name] = None
        elif kind in ("int", "bigint"):
            lim = 2**31 if kind == "int" else 2**63
            out[name] = x if type(x) is int and -lim <= x < lim else None
        else:
            out[name] = x if isinstance(x, str) else json.dumps(x, separators=(",", ":"), ensure_ascii=False)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def topic(request, data_dir):
    tables = f"{data_dir}/{request.param}"
    br = pd.read_parquet(f"{tables}/broker_records.parquet")
    vc = br[br.topic == "visit_changes"]
    deliveries = [(r.partition, r.offset, r.timestamp, py_parse(r.value)) for r in vc.itertuples()]
    distinct = {}
    for p, off, ts, o in deliveries:
        distinct[(p, off)] = (ts, o)
    return tables, deliveries, distinct


def is_insert(o, db="ads", table="visits", op="I"):
    return o is not None and o.get("databaseName") == db and o.get("tableName") == table and o.get("msgType") == op


def image_time(o):
    return py_typed(o)["imageTime"]


def test_parse_and_quarantine_cover_every_message(spark, topic):
    tables, _, distinct = topic
    got = plans.parse_change_records(spark, tables).toPandas()
    expected = {k: py_typed(o) for k, (ts, o) in distinct.items() if o is not None}
    assert len(got) == len(expected)
    for r in got.to_dict("records"):
        exp = expected[(r["partition"], r["offset"])]
        for name, _ in CHANGE_FIELDS:
            v = r[name]
            v = None if v is None or (isinstance(v, float) and pd.isna(v)) else v
            assert v == exp[name], (r["partition"], r["offset"], name)
    bad = plans.malformed_change_messages(spark, tables).toPandas()
    assert len(bad) == sum(1 for ts, o in distinct.values() if o is None)
    assert not set(zip(bad.partition, bad.offset)) & set(zip(got.partition, got.offset))


def test_field_type_errors_brute_force(spark, topic):
    tables, _, distinct = topic
    expected = set()
    for (p, off), (ts, o) in distinct.items():
        if o is None:
            continue
        for name in ("advertiserId", "age", "resideTime", "star", "type", "id"):
            x = o.get(name)
            lim = 2**63 if name == "id" else 2**31
            if name in o and x is not None and not (type(x) is int and -lim <= x < lim):
                expected.add((p, off, name, json.dumps(x, ensure_ascii=False)))
    got = {tuple(r) for r in plans.change_field_type_errors(spark, tables).collect()}
    assert got == expected


def test_filters_and_day_counts(spark, topic):
    tables, deliveries, distinct = topic
    day = "2025-05-12"
    cf = plans.change_filter(spark, tables).toPandas()
    assert len(cf) == sum(1 for ts, o in distinct.values() if is_insert(o))
    today = plans.today_inserts(spark, tables, as_of=day).collect()
    n_today = sum(1 for _, _, _, o in deliveries if is_insert(o) and (image_time(o) or "")[:10] == day and image_time(o))
    assert [(str(r.as_of), r.cnt) for r in today] == [(day, n_today)]
    shops = plans.today_inserts_per_shop(spark, tables, as_of=day).toPandas()
    assert shops.cnt.sum() == n_today
    daily = {r.event_day: r.cnt for r in plans.daily_inserts(spark, tables).collect()}
    expected = Counter(
        image_time(o)[:10] for _, _, _, o in deliveries if is_insert(o) and image_time(o) and len(image_time(o)) >= 10
    )
    assert daily == dict(expected)
    assert daily.get(day) == n_today
    check = plans.change_day_check(spark, tables, as_of=day).toPandas()
    assert len(check) == sum(1 for ts, o in distinct.values() if o is not None)
    exp_today = sum(1 for ts, o in distinct.values() if o is not None and (image_time(o) or "")[:10] == day)
    assert int(check.is_today.sum()) == exp_today


def test_hourly_inserts_brute_force(spark, topic):
    tables, deliveries, _ = topic
    expected = Counter()
    for _, _, _, o in deliveries:
        t = image_time(o) if is_insert(o) else None
        if t and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
            try:
                ts = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
            expected[ts.replace(minute=0, second=0)] += 1
    got = {
        pd.Timestamp(r.hour_start).tz_localize(None).to_pydatetime() if pd.Timestamp(r.hour_start).tzinfo
        else pd.Timestamp(r.hour_start).to_pydatetime(): r.cnt
        for r in plans.hourly_inserts(spark, tables).collect()
    }
    assert got == dict(expected)


def test_counts_by_op_and_dedup(spark, topic):
    tables, deliveries, distinct = topic
    by_op = plans.change_counts_by_op(spark, tables).toPandas()
    assert by_op.cnt.sum() == sum(1 for _, _, _, o in deliveries if o is not None)
    firsts = {}
    for (p, off), (ts, o) in distinct.items():
        if o is None or o.get("msgid") is None:
            continue
        mid = py_typed(o)["msgid"]
        key = (ts, p, off)
        cur = firsts.get(mid)
        firsts[mid] = [min(cur[0], key), cur[1] + 1] if cur else [key, 1]
    got = {r.msgid: (r.partition, r.offset, r.deliveries) for r in plans.dedup_change_messages(spark, tables).collect()}
    assert got == {m: (k[1], k[2], n) for m, (k, n) in firsts.items()}


def test_current_state_brute_force(spark, topic):
    tables, _, distinct = topic
    state = {}
    for (p, off), (ts, o) in distinct.items():
        if o is None or o.get("databaseName") != "ads" or o.get("tableName") != "visits":
            continue
        if o.get("msgType") not in ("I", "U", "D") or py_typed(o)["id"] is None:
            continue
        t = py_typed(o)
        rec = ((ts, p, off), t["msgType"], t["imageTime"], t["shopId"], t["equno"])
        cur = state.get(t["id"])
        state[t["id"]] = [max(cur[0], rec, key=lambda z: z[0]), cur[1] + 1] if cur else [rec, 1]
    expected = {i: (r[1], r[2], r[3], r[4], n) for i, (r, n) in state.items() if r[1] != "D"}
    got = {
        r.id: (r.msg_type, r.image_time, r.shop_id, r.equno, r.changes)
        for r in plans.change_current_state(spark, tables).collect()
    }
    assert got == expected


def naive_utc(ts) -> pd.Timestamp:
    t = pd.Timestamp(ts)
    return t.tz_convert(None) if t.tzinfo else t


def test_delivery_lag_brute_force(spark, topic):
    tables, _, distinct = topic
    lags = {}
    for (p, off), (ts, o) in distinct.items():
        t = image_time(o) if is_insert(o) else None
        if not t or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
            continue
        try:
            captured = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
        sent = pd.Timestamp(ts).to_pydatetime()
        hour = sent.replace(minute=0, second=0, microsecond=0)
        lags.setdefault(hour, []).append((sent - captured).total_seconds())
    got = {naive_utc(r.hour_start): r for r in plans.change_delivery_lag(spark, tables).collect()}
    assert len(got) == len(lags)
    for hour, values in lags.items():
        values.sort()
        row = got[naive_utc(hour)]
        n = len(values)
        assert row.records == n
        assert abs(row.max_lag_s - values[-1]) < 1e-6
        assert abs(row.p50_lag_s - values[max(0, math.ceil(0.5 * n) - 1)]) < 1e-6
        assert abs(row.p95_lag_s - values[max(0, math.ceil(0.95 * n) - 1)]) < 1e-6


def test_state_table_merges_batches_into_versions(spark, sf001, tmp_path):
    records = spark.read.parquet(f"{sf001}/broker_records.parquet").distinct()
    table = str(tmp_path / "visits_state")
    plans.merge_changes_into(spark, records.where(F.col("offset") % 2 == 0), table)
    merged = plans.merge_changes_into(spark, records.where(F.col("offset") % 2 == 1), table)
    assert sorted(os.listdir(table))[:2] == ["v=0000000001", "v=0000000002"]
    one_pass = plans.change_current_state(spark, sf001)
    assert {tuple(r) for r in merged.collect()} == {tuple(r) for r in one_pass.collect()}
    assert not any(r.msg_type == "D" for r in merged.collect())
    again = plans.merge_changes_into(spark, records.where(F.col("offset") % 3 == 1), table)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in one_pass.collect()}


def test_compacted_changes_give_the_same_state(spark, odd, tmp_path):
    records = spark.read.parquet(f"{odd}/broker_records.parquet")
    table, compacted = str(tmp_path / "changes"), str(tmp_path / "compacted")
    plans.merge_changes_into(spark, records.where(F.col("offset") % 2 == 0), table)
    plans.merge_changes_into(spark, records.where(F.col("offset") % 3 != 1), table)
    plans.compact_changes(spark, table, compacted)
    assert read_all(spark, compacted).count() < read_all(spark, table).count()
    rest = records.where(F.col("offset") % 3 == 1)
    both = [{tuple(r) for r in plans.merge_changes_into(spark, rest, path).collect()} for path in (table, compacted)]
    assert both[0] == both[1] == {tuple(r) for r in plans.change_current_state(spark, odd).collect()}
    with pytest.raises(ValueError):
        plans.compact_changes(spark, table, compacted)


def test_raw_values_keep_fractions_and_key_order(spark):
    # Messages made up for the test.
    messages = ['{"age": 2.0, "star": "3", "type": 1e2, "id": null}', '{"age": 4, "star": {"b": 1, "a": 2}}']
    rows = [("visit_changes", 0, i, dt.datetime(2025, 5, 5), m.encode()) for i, m in enumerate(messages)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    got = {(r.offset, r.field): r.raw for r in changes.field_type_errors(df).collect()}
    assert got == {(0, "age"): "2.0", (0, "star"): '"3"', (0, "type"): "1e2", (1, "star"): '{"b":1,"a":2}'}


def test_quarantine_is_written_to_its_own_table(spark, sf001, tmp_path):
    target = str(tmp_path / "quarantine")
    got = plans.malformed_change_messages(spark, sf001, target)
    assert spark.read.parquet(target).count() == got.count() > 0
    with pytest.raises(Exception):
        plans.malformed_change_messages(spark, sf001, target)


def _fuzz_messages(seed: int, n: int) -> list[str]:
    # Messages made up for the test: mutations of small JSON documents.
    rng = random.Random(seed)
    scalars = [0, -3, 12.5, 2**40, "x", "", "a}]b", "女", True, None]

    def value(depth: int):
        kind = rng.randrange(6 if depth < 3 else 3)
        if kind < 3:
            return rng.choice(scalars)
        if kind == 3:
            return [value(depth + 1) for _ in range(rng.randrange(3))]
        return {rng.choice(["msgType", "age", "id", "k", "imageTime"]): value(depth + 1) for _ in range(rng.randrange(4))}

    out = []
    for _ in range(n):
        doc = {"msgType": rng.choice(["I", "U"]), "age": value(1), "extra": value(1)}
        text = json.dumps(doc if rng.random() < 0.8 else value(0), indent=rng.choice([None, 1, 2]))
        r = rng.random()
        if r < 0.15:
            text = text[: rng.randrange(len(text) + 1)]
        elif r < 0.3:
            text = text + rng.choice(["}", "]", " x", ",{}", "]{}", "} ]", "\n", "  ", "\t"])
        elif r < 0.35:
            text = rng.choice([" ", "\n", "x"]) + text
        elif r < 0.4:
            text = text.replace('"', "'")
        elif r < 0.45 and text.endswith("}"):
            text = text[:-1] + ', "age": NaN}'
        elif r < 0.5 and text.endswith("}"):
            text = text[:-1] + ', "msgType": "D"}'
        out.append(text)
    return out


@pytest.mark.parametrize("seed", [11, 12])
def test_object_rule_agrees_with_python_json_on_fuzzed_messages(spark, seed):
    messages = _fuzz_messages(seed, 400)
    df = records_df(spark, messages)
    got = {r.offset: r.parsed_ok for r in changes.change_messages(df).collect()}
    expected = [py_parse(m.encode("utf-8")) is not None for m in messages]
    assert [got[i] for i in range(len(messages))] == expected
    assert 0 < sum(expected) < len(messages)


def test_open_versions_are_the_current_state(spark, topic):
    tables, _, distinct = topic
    versions = plans.change_version_history(spark, tables).collect()
    current = {r.id: (r.msg_type, r.image_time, r.shop_id, r.equno) for r in plans.change_current_state(spark, tables).collect()}
    still_valid = [r for r in versions if r.valid_to is None]
    assert {r.id: (r.msg_type, r.image_time, r.shop_id, r.equno) for r in still_valid} == current and len(still_valid) == len(current)
    changes_of = {}
    for (p, off), (ts, o) in distinct.items():
        if o and o.get("databaseName") == "ads" and o.get("tableName") == "visits" and o.get("msgType") in ("I", "U", "D") and py_typed(o)["id"] is not None:
            changes_of.setdefault(o["id"], []).append((naive_utc(ts), p, off, o["msgType"]))
    expected = {}
    for own in changes_of.values():
        own.sort()
        for (ts, p, off, op), after in zip(own, [*own[1:], (None,)]):
            if op != "D":
                expected[p, off] = (ts, after[0])
    assert {(r.partition, r.offset): (naive_utc(r.valid_from), r.valid_to and naive_utc(r.valid_to)) for r in versions} == expected


def test_device_outages_brute_force(spark, topic):
    tables, deliveries, _ = topic
    heard = {}
    for _, _, ts, o in deliveries:
        if o is not None and py_typed(o)["equno"] is not None:
            heard.setdefault(py_typed(o)["equno"], set()).add(naive_utc(ts))
    latest, day = max(max(times) for times in heard.values()), pd.Timedelta(hours=24)
    expected = set()
    for device, times in heard.items():
        times = sorted(times)
        expected |= {(device, a, b) for a, b in zip(times, times[1:]) if b - a > day}
        expected |= {(device, times[-1], None)} if latest - times[-1] > day else set()
    got = plans.device_outages(spark, tables).collect()
    assert {(r.equno, naive_utc(r.silent_from), r.heard_again and naive_utc(r.heard_again)) for r in got} == expected and len(got) == len(expected)


def test_exactly_a_day_is_no_outage(spark):
    at = [dt.datetime(2025, 5, 5), dt.datetime(2025, 5, 6), dt.datetime(2025, 5, 7, 0, 0, 0, 1)]
    rows = [("visit_changes", 0, i, t, b'{"equno": "e"}') for i, t in enumerate(at)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    assert [(r.silent_from, r.heard_again) for r in changes.device_outages(df).collect()] == [(at[1], at[2])]


def test_shop_reports_brute_force(spark, topic):
    tables, _, distinct = topic
    visits, by_hour = {}, {}
    for _, o in distinct.values():
        if is_insert(o) and None not in ((t := py_typed(o))["id"], t["shopId"]) and (at := t["imageTime"] or ""):
            if len(at) >= 10:
                visits.setdefault((t["shopId"], at[:10]), set()).add(t["id"])
            if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", at) and not pd.isna(pd.to_datetime(at, errors="coerce")):
                by_hour.setdefault((t["shopId"], int(at[11:13])), set()).add(t["id"])
    records = pd.read_parquet(f"{tables}/broker_records.parquet")
    sales = {}
    for r in records[records.topic == "pos_sync"].drop_duplicates(["partition", "offset"]).itertuples():
        if o := py_parse(r.value):
            sales.setdefault((o["store"], o["ts"][:10]), []).append(o["amount"])
    got = {(r.shop_id, r.day): r for r in plans.shop_visits_and_sales(spark, tables).collect()}
    assert got.keys() == visits.keys() | sales.keys()
    for key, r in got.items():
        n, amounts = len(visits.get(key, ())), sales.get(key, [])
        assert (r.visits, r.sales, r.revenue) == (n, len(amounts), pytest.approx(sum(amounts)))
        assert r.sales_per_visit == (len(amounts) / n if n else None)
    assert any(not r.visits for r in got.values()) and any(not r.sales for r in got.values())
    hours = {(r.shop_id, r.hour): r.visits for r in plans.shop_visits_by_hour(spark, tables).collect()}
    assert hours == {key: len(ids) for key, ids in by_hour.items()}
