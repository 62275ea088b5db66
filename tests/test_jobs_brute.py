"""Jobs without SQL stating their result, checked against plain-Python versions of
their rules over the same tables."""

import datetime as dt
import json
import os
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rivulet.jobs import kafka, metrics, people, specs

UTC = dt.timezone.utc


def rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def as_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text, object_pairs_hook=_no_dup)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _no_dup(pairs):
    d = {}
    for k, v in pairs:
        if k in d:
            raise ValueError("duplicate key")
        d[k] = v
    return d


def iso(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t if t.tzinfo else t.replace(tzinfo=UTC)


def naive(t):
    return None if t is None else t.astimezone(UTC).replace(tzinfo=None)


FOLDERS = ["small", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_value_decode(spark, folder):
    want = Counter(decode(r["value"]) for r in rows(folder, "kafka_records"))
    assert Counter(r.value for r in kafka.value_decode(spark, folder).collect()) == want


def test_payload_to_columns(spark, folder):
    want = {}
    for r in rows(folder, "kafka_records"):
        o = as_object(decode(r["value"]))
        age = o.get("age") if o else None
        ok_age = age if isinstance(age, int) and not isinstance(age, bool) and -2**31 <= age < 2**31 else None
        addr = o.get("address") if o else None
        want[(r["topic"], r["partition"], r["offset"])] = (
            o is not None,
            o.get("name") if o and isinstance(o.get("name"), str) else None,
            ok_age,
            naive(iso(o.get("event_time"))) if o else None,
            addr.get("city") if isinstance(addr, dict) and isinstance(addr.get("city"), str) else None,
        )
    got = {(r.topic, r.partition, r.offset): (r.ok, r.name, r.age, r.event_time, r.city)
           for r in kafka.payload_to_columns(spark, folder).collect()}
    assert got == want


def _reason(v):
    if v is None:
        return "null_value"
    if len(v) == 0:
        return "empty"
    try:
        text = bytes(v).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8"
    return None if as_object(text) is not None else "not_json"


def test_duplicate_messages(spark, folder):
    recs = rows(folder, "kafka_records")
    by = defaultdict(list)
    for r in recs:
        by[(r["topic"], r["partition"], r["key"], r["value"])].append(r)
    want = Counter()
    for r in recs:
        dup = any(o["offset"] < r["offset"] and abs(r["timestamp"] - o["timestamp"]) <= dt.timedelta(seconds=60)
                  for o in by[(r["topic"], r["partition"], r["key"], r["value"])])
        if not dup:
            want[(r["topic"], r["partition"], r["offset"], decode(r["value"]))] += 1
    got = Counter((r.topic, r.partition, r.offset, r.value_text) for r in kafka.duplicate_free(spark, folder).collect())
    assert got == want


def test_top_keys_per_hour(spark, folder):
    counts = defaultdict(Counter)
    for r in rows(folder, "kafka_records"):
        if r["key"] is not None:
            h = naive(r["timestamp"]).replace(minute=0, second=0, microsecond=0)
            counts[h][bytes(r["key"])] += 1
    want = set()
    for h, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        want |= {(h, i + 1, k.decode("utf-8", "replace"), n) for i, (k, n) in enumerate(ranked)}
    got = {(r.hour, r.rank, r.key_text, r.records) for r in kafka.top_keys_per_hour(spark, folder).collect()}
    assert got == want


def test_payload_window_counts_and_lag(spark, folder):
    win = Counter()
    lag = defaultdict(list)
    for r in rows(folder, "kafka_records"):
        o = as_object(decode(r["value"]))
        et = iso(o.get("event_time")) if o else None
        if et is None:
            continue
        if r["topic"] in ("ingestion", "ingestion-retry"):
            e = naive(et)
            start = e.replace(minute=e.minute - e.minute % 10, second=0, microsecond=0)
            src = o.get("source") if isinstance(o.get("source"), str) else None
            win[(start, src)] += 1
        h = naive(r["timestamp"]).replace(minute=0, second=0, microsecond=0)
        lag[(r["topic"], h)].append((r["timestamp"] - et).total_seconds())
    got = {(r.window_start, r.source): r["count"] for r in kafka.payload_window_counts(spark, folder).collect()}
    assert got == dict(win)
    got_lag = {(r.topic, r.hour): (r.records, round(r.avg_lag_s, 3), round(r.max_lag_s, 3))
               for r in kafka.event_lag(spark, folder).collect()}
    assert got_lag == {k: (len(v), round(sum(v) / len(v), 3), round(max(v), 3)) for k, v in lag.items()}


def _json_values(df, col):
    return Counter(json.dumps(json.loads(r[col]), sort_keys=True) for r in df.collect())


def _iso_ms(t):
    return naive(t).strftime("%Y-%m-%dT%H:%M:%S.") + f"{naive(t).microsecond // 1000:03d}Z"


def _strict(a):
    if a is None or not a.lstrip("-").isdigit() or not a.lstrip("-").isascii() or a.count("-") > (1 if a.startswith("-") else 0):
        return None
    n = int(a)
    return n if -2**31 <= n < 2**31 else None


def test_people_messages_and_documents(spark, folder):
    want = Counter()
    for r in rows(folder, "people_feed"):
        d = {"name": r["name"], "surname": r["surname"], "age": _strict(r["age"]),
             "process_time": _iso_ms(r["process_time"]) if r["process_time"] else None}
        want[json.dumps({k: v for k, v in d.items() if v is not None}, sort_keys=True)] += 1
    assert _json_values(kafka.people_messages(spark, folder), "message") == want
    docs = kafka.people_documents(spark, folder)
    assert {r.resource for r in docs.collect()} == {"spark/people"}
    assert _json_values(docs, "document") == want


def test_metrics_messages(spark, folder):
    want = Counter()
    for r in rows(folder, "query_events"):
        d = dict(r)
        d["event_time"] = _iso_ms(d["event_time"])
        want[json.dumps({k: v for k, v in d.items() if v is not None}, sort_keys=True)] += 1
    assert _json_values(metrics.metrics_messages(spark, folder), "message") == want


def _progress(folder):
    seen = set()
    out = []
    for r in rows(folder, "query_events"):
        key = tuple(sorted(r.items()))
        if key in seen:
            continue
        seen.add(key)
        p = as_object(r["progress_json"]) if r["event"] == "progress" else None
        out.append((r, p))
    return out


def test_metrics_table(spark, folder):
    want = Counter()
    for r, p in _progress(folder):
        ops = (p or {}).get("stateOperators") or []
        wm = iso(((p or {}).get("eventTime") or {}).get("watermark"))
        want[(r["event"], r["run_id"], r["batch_id"],
              (p.get("numInputRows") if p else r["num_input_rows"]),
              (p.get("durationMs") or {}).get("triggerExecution") if p else None,
              naive(wm),
              sum(o.get("numRowsDroppedByWatermark") or 0 for o in ops) if ops else None,
              (p is not None) if r["event"] == "progress" else None)] += 1
    got = Counter((r.event, r.run_id, r.batch_id, r.num_input_rows, r.trigger_ms, r.watermark,
                   r.dropped_by_watermark, r.parse_ok) for r in metrics.query_metrics_table(spark, folder).collect())
    assert got == want


def test_source_progress(spark, folder):
    want = Counter()
    for r, p in _progress(folder):
        if p is None:
            continue
        for i, s in enumerate(p.get("sources") or []):
            off = [None if s.get(k) is None else json.dumps(s.get(k), sort_keys=True) for k in ("startOffset", "endOffset")]
            want[(r["run_id"], r["batch_id"], i, s.get("description"), *off, s.get("numInputRows"))] += 1
    got = Counter()
    for r in metrics.source_progress(spark, folder).collect():
        off = [None if x is None else json.dumps(json.loads(x), sort_keys=True) for x in (r.start_offset, r.end_offset)]
        got[(r.run_id, r.batch_id, r.source_index, r.description, *off, r.num_input_rows)] += 1
    assert got == want


def test_state_growth_and_watermark_drops(spark, folder):
    events = defaultdict(list)
    daily = defaultdict(lambda: [0, 0, None])
    for r, p in _progress(folder):
        ops = (p or {}).get("stateOperators") or []
        if not ops:
            continue
        state = sum(o.get("numRowsTotal") or 0 for o in ops)
        mem = sum(o.get("memoryUsedBytes") or 0 for o in ops)
        events[r["query_id"]].append((r["event_time"], r["batch_id"], state, mem))
        d = daily[(r["query_id"], naive(r["event_time"]).date())]
        d[0] += 1
        d[1] += sum(o.get("numRowsDroppedByWatermark") or 0 for o in ops)
        wm = naive(iso(((p.get("eventTime") or {}).get("watermark"))))
        if wm is not None and (d[2] is None or wm > d[2]):
            d[2] = wm
    want = {}
    for q, ev in events.items():
        first = min(ev, key=lambda e: (e[0], e[1], e[2]))
        last = max(ev, key=lambda e: (e[0], e[1], e[2]))
        want[q] = (first[2], last[2], max(e[3] for e in ev))
    got = {r.query_id: (r.first_state_rows, r.last_state_rows, r.peak_memory)
           for r in metrics.state_growth(spark, folder).collect()}
    assert got == want
    got_d = {(r.query_id, r.day): [r.batches, r.dropped, r.last_watermark]
             for r in metrics.watermark_drops(spark, folder).collect()}
    assert got_d == {k: v for k, v in daily.items()}


def _key(s):
    if s is None:
        return None
    k = unicodedata.normalize("NFC", s).strip().lower()
    return k or None


def test_approximate_jobs_within_bounds(spark, folder):
    ppl = rows(folder, "people_feed")
    per_hour = defaultdict(set)
    n_rows = Counter()
    for r in ppl:
        if r["process_time"] is not None:
            h = naive(r["process_time"]).replace(minute=0, second=0, microsecond=0)
            n_rows[h] += 1
            if r["name"] is not None:
                per_hour[h].add(r["name"])
    for r in people.distinct_names_per_hour(spark, folder).collect():
        assert r.rows == n_rows[r.window_start]
        exact = len(per_hour[r.window_start])
        assert abs(r.distinct_names_est - exact) <= 0.05 * exact
    pairs = {(r["name"], r["surname"]) for r in ppl if r["name"] is not None and r["surname"] is not None}
    tot = people.distinct_people_estimate(spark, folder).first()
    assert tot.rows == sum(1 for r in ppl if r["name"] is not None and r["surname"] is not None)
    assert abs(tot.persons_est - len(pairs)) <= 0.03 * len(pairs)
    ages = defaultdict(list)
    for r in ppl:
        a = _strict(r["age"])
        if r["process_time"] is not None and a is not None and 0 <= a <= 150:
            ages[naive(r["process_time"]).date()].append(a)
    for r in people.age_percentiles_per_day(spark, folder).collect():
        vals = sorted(ages[r.day])
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            # No 1-based rank lies within 0.01 n of q n when n is small and q n
            # is not a whole number; the value at rank ceil(q n) is under one rank away.
            bound = max(0.01 * len(vals), 1.0)
            assert ranks and any(abs(k - q * len(vals)) <= bound for k in ranks)


def test_payload_key_drift(spark, folder):
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in rows(folder, "kafka_records"):
        o = as_object(decode(r["value"]))
        if o is None:
            continue
        w = want[(r["topic"], naive(r["timestamp"]).replace(minute=0, second=0, microsecond=0))]
        w[0] += 1
        w[1] += "Name" in o
        w[2] += not isinstance(o.get("name"), str)
        w[3] += isinstance(o.get("age"), str)
        w[4] += iso(o.get("event_time")) is None
    got = {(r.topic, r.hour): [r.payloads, r.capitalized_name, r.no_text_name, r.age_as_text, r.no_event_time]
           for r in kafka.payload_key_drift(spark, folder).collect()}
    assert got == dict(want)


def test_flattened_messages(spark, folder):
    want = Counter()
    for r in rows(folder, "kafka_records"):
        if r["topic"] == "ingestion":
            text = decode(r["value"])
            fields = as_object(text)
            if fields is None:
                fields = {} if text is None else {"value": text}
            fields = {k: v for k, v in fields.items() if v is not None} | {"dummyNum1": 1, "dummyNum2": 2}
            want[json.dumps(fields, sort_keys=True)] += 1
    found = Counter(json.dumps(json.loads(r.message), sort_keys=True) for r in kafka.ingestion_flattened(spark, folder).collect())
    assert found == want
