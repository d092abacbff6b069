"""Document jobs against a plain Python rebuild from the same tables."""

from __future__ import annotations

import base64
import datetime as dt
import decimal
import json
import math

import pyarrow.parquet as pq
import pytest
from clickrelay.plans import records


def _json_value(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.") + \
            f"{v.microsecond // 1000:03d}Z"
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bytes):
        return base64.b64encode(v).decode()
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _same_json(got: dict, want: dict) -> bool:
    if set(got) != set(want):
        return False
    for k, w in want.items():
        g = got[k]
        if isinstance(w, float) or isinstance(g, float):
            if not math.isclose(float(g), float(w), rel_tol=1e-6, abs_tol=1e-9):
                return False
        elif g != w:
            return False
    return True


def _rows(tables_dir: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        key = (r["topic"], r["partition"], r["offset"])
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def _index(route, ts) -> str:
    """Index name of a route at instant ``ts``, formatting the suffix in plain Python."""
    import re
    suffix = route.index_suffix or ""
    codes = {"yyyy": "%Y", "MM": "%m", "dd": "%d", "HH": "%H"}

    def fmt(m):
        pattern = m.group(1)
        for k, v in codes.items():
            pattern = pattern.replace(k, v)
        return ts.astimezone(dt.timezone.utc).strftime(pattern)
    return route.target + re.sub(r"\{([^}]*)\}", fmt, suffix)


def _body(payload: dict, rename: dict | None = None, drop=()) -> dict:
    rename = rename or {}
    return {rename.get(k, k): _json_value(v) for k, v in payload.items()
            if v is not None and k not in drop}


def test_index_append(spark, tables):
    got = {r["id"]: r for r in records.index_append(spark, tables).collect()}
    want = {f"{r['topic']}|{r['partition']}|{r['offset']}": _body(r["value"])
            for r in _rows(tables, "device_records")
            if r["topic"] == "devices" and r["value"] is not None}
    assert set(got) == set(want)
    for i, body in want.items():
        assert got[i]["index"] == "devices" and got[i]["doc_type"] == "devices"
        assert _same_json(json.loads(got[i]["source"]), body), i


def _upserts(rows, key, rename=None, drop=()):
    latest: dict[str, dict] = {}
    order: dict[tuple, tuple] = {}
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        p = r["value"]
        if p is None or p[key] is None:
            continue
        doc = latest.setdefault(str(p[key]), {})
        for k, v in _body(p, rename, drop).items():
            doc[k] = v
            order[(str(p[key]), k)] = (r["timestamp"], r["partition"], r["offset"])
    return latest


def test_index_upsert_keeps_older_values_over_newer_nulls(spark, tables):
    got = {r["id"]: json.loads(r["source"]) for r in records.index_upsert(spark, tables).collect()}
    want = _upserts([r for r in _rows(tables, "profile_updates") if r["topic"] == "profiles"],
                    "user_id")
    assert set(got) == set(want)
    for i, body in want.items():
        assert _same_json(got[i], body), i


def test_map_documents(spark, tables):
    got = {r["id"]: json.loads(r["source"]) for r in records.map_documents(spark, tables).collect()}
    want = {}
    for table in ("device_records", "profile_updates"):
        for r in _rows(tables, table):
            if r["value"] is not None:
                want[f"{r['topic']}|{r['partition']}|{r['offset']}"] = _body(r["value"])
    assert set(got) == set(want)
    assert all(_same_json(got[i], b) for i, b in want.items())
