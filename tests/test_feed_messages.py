"""Feed validation agrees with a direct reading of the message rules."""

import datetime
import json
import os
import re

import pytest

from shoplens.plans import jobs, streams
from shoplens.schema import FEED_SCHEMA
from shoplens.sources.feed import feed_lateness, invalid_messages, parse_feed, valid_events
from tests.conftest import data_dir

BEHAVIORS = {"pv", "fav", "cart", "buy"}
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LO, HI = 1511539200, 1512316800


def _id(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v) and int(v) < 2**63:
        return int(v)
    return None


def check_by_hand(payload):
    if payload is None:
        return None
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    ids = [_id(obj.get(k)) for k in ("customer_id", "goods_id", "category", "tsp")]
    b = obj.get("behavior")
    if any(i is None for i in ids) or not isinstance(b, str):
        return None
    b = b.strip(" \t\r\n").translate(LOWER)
    if b not in BEHAVIORS or not LO <= ids[3] <= HI:
        return None
    return (ids[0], ids[1], ids[2], b, ids[3])


# Made-up payloads for the test.
ODD_PAYLOADS = [
    '{"customer_id": 1, "goods_id": 2, "category": 3, "behavior": "pv", "tsp": 1511539200} xyz',
    '{"customer_id": 1, "goods_id": 2, "category": 3, "behavior": "pv", "tsp": 1511539200}, 5',
    '{"customer_id": 1, "goods_id": 2, "category": 3, "behavior": "pv", "tsp": 1511539200}',
    '{"tsp": 1512316800, "behavior": " BUY\\t", "goods_id": "2", "category": 3, "customer_id": "1"}',
    '{"customer_id": 1, "goods_id": 2, "category": 3, "behavior": "\\u0070v", "tsp": 1511539300}',
    '{"customer_id": 1.0, "goods_id": 2, "category": 3, "behavior": "pv", "tsp": 1511539300}',
    '{"customer_id": 1e3, "goods_id": 2, "category": 3, "behavior": "pv", "tsp": 1511539300}',
    '{"customer_id": "-1", "goods_id": 2, "category": 3, "behavior": "pv", "tsp": 1511539300}',
    '{"customer_id": -1, "goods_id": 2, "category": 3, "behavior": "pv", "tsp": 1511539300}',
    '{"customer_id": 1, "goods_id": 2, "category": null, "behavior": "pv", "tsp": 1511539300}',
    '{"customer_id": 1, "goods_id": 2, "behavior": "pv", "tsp": 1511539300}',
    '{"customer_id": 1, "goods_id": 2, "category": 3, "behavior": "pv", "tsp": 1511539300000}',
    '{"customer_id": 1, "goods_id": 2, "category": 3, "behavior": "pv", "tsp": 1511539199}',
    '{"customer_id": 1, "goods_id": 2, "category": 3, "behavior": 5, "tsp": 1511539300}',
    '{"customer_id": 1, "goods_id": 2, "category": 3, "behavior": "pv", "tsp": 1511539300, "x": {"y": [1, 2]}}',
    '{"customer_id": 9223372036854775808, "goods_id": 2, "category": 3, "behavior": "pv", "tsp": 1511539300}',
    '{"customer_id": true, "goods_id": 2, "category": 3, "behavior": "pv", "tsp": 1511539300}',
    '{"customer_id": 1, "goods_id": 2, "category": 3, "behavior": "pv", "tsp": 15115',
    '[{"customer_id": 1, "goods_id": 2, "category": 3, "behavior": "pv", "tsp": 1511539300}]',
    "not json",
    None,
]


def _check(spark, feed):
    parsed = parse_feed(feed)
    got = {}
    for r in parsed.collect():
        key = (r["feed_partition"], r["feed_offset"])
        got[key] = None if r["reason"] else (r["customer_id"], r["goods_id"], r["category"], r["behavior"], r["tsp"])
    want = {(r["feed_partition"], r["feed_offset"]): check_by_hand(r["payload"]) for r in feed.collect()}
    assert got == want


def test_odd_payloads(spark):
    import datetime as dt

    rows = [(0, i, dt.datetime(2017, 11, 25), None, p) for i, p in enumerate(ODD_PAYLOADS)]
    feed = spark.createDataFrame(rows, "feed_partition int, feed_offset bigint, arrival_ts timestamp, msg_key string, payload string")
    _check(spark, feed)


@pytest.mark.parametrize("folder", [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))])
def test_feed_tables(spark, folder):
    _check(spark, spark.read.parquet(f"{data_dir(folder)}/behavior_feed.parquet"))


def test_lateness_by_hand(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.01')}/behavior_feed.parquet")
    stats = {}
    seen = {}
    for r in feed.collect():
        s = stats.setdefault(r["feed_partition"], {"messages": 0, "invalid": 0, "valid": 0, "late": 0, "max": None})
        s["messages"] += 1
        ev = check_by_hand(r["payload"])
        if ev is None:
            s["invalid"] += 1
            continue
        s["valid"] += 1
        seen.setdefault(r["feed_partition"], set()).add(ev)
        late = r["arrival_ts"].timestamp() - ev[4]
        s["late"] += late > 3600
        whole = int(late // 1)
        s["max"] = whole if s["max"] is None else max(s["max"], whole)
    got = {r["feed_partition"]: r for r in feed_lateness(feed).collect()}
    assert set(got) == set(stats)
    for p, s in stats.items():
        g = got[p]
        assert (g["messages"], g["invalid"], g["late"], g["max_lateness_seconds"]) == (s["messages"], s["invalid"], s["late"], s["max"])
        assert g["redelivered"] == s["valid"] - len(seen.get(p, ()))


def test_messages_may_repeat_keys(spark, tmp_path):
    # Made-up messages: an unrelated key twice, then invalid JSON.
    payloads = ['{"x":1,"customer_id":1,"goods_id":2,"category":3,"behavior":"pv","tsp":1511539200,"x":2}', "{"]
    rows = [(0, i, datetime.datetime(2017, 11, 25), "1", payload) for i, payload in enumerate(payloads)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(str(tmp_path / "behavior_feed.parquet"))
    setting = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    assert [tuple(r)[:5] for r in streams.ingest_feed(spark, str(tmp_path)).collect()] == [(1, 2, 3, "pv", 1511539200)]
    assert jobs.feed_lateness(spark, str(tmp_path)).first().invalid == 1
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == setting


def test_each_message_is_parsed_once(spark):
    messages = spark.read.parquet(f"{data_dir('sf0.001')}/behavior_feed.parquet")
    for rows in (valid_events(parse_feed(messages)), invalid_messages(parse_feed(messages))):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1
