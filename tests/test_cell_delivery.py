"""Routed cell delivery against a plain Python rebuild using struct.pack encodings."""

from __future__ import annotations

import datetime as dt
import decimal
import struct

import pyarrow.parquet as pq

from clickrelay.plans import compaction, records


def _unscaled_bytes(n: int) -> bytes:
    bits = (~n).bit_length() if n < 0 else n.bit_length()
    return n.to_bytes(bits // 8 + 1, "big", signed=True)


def encode(v, kind: str) -> bytes:
    if kind == "bool":
        return b"\xff" if v else b"\x00"
    if kind in ("int8", "int16", "int32", "int64"):
        return struct.pack({"int8": ">b", "int16": ">h", "int32": ">i", "int64": ">q"}[kind], v)
    if kind == "float":
        return struct.pack(">f", v)
    if kind == "double":
        return struct.pack(">d", v)
    if kind == "string":
        return v.encode("utf-8")
    if kind == "bytes":
        return bytes(v)
    if kind == "decimal2":
        return struct.pack(">i", 2) + _unscaled_bytes(int(v.scaleb(2)))
    if kind == "date":
        return struct.pack(">i", (v - dt.date(1970, 1, 1)).days)
    if kind == "timestamp":
        u = v.astimezone(dt.timezone.utc)
        return (u.strftime("%Y-%m-%dT%H:%M:%S.") + f"{u.microsecond // 1000:03d}Z").encode()
    raise ValueError(kind)


DEVICE_KINDS = {"device_id": "int64", "owner_uid": "string", "os_type": "string",
                "active": "bool", "level": "int8", "battery_pct": "int16", "signal_dbm": "float",
                "temp_c": "double", "firmware": "string", "credit": "decimal2",
                "seen_date": "date", "seen_time_ms": "int32", "updated_at": "timestamp",
                "blob": "bytes"}
READING_KINDS = {"reading_id": "int64", "device_key": "string", "sensor": "string",
                 "reading": "double", "ok": "bool", "taken_at": "timestamp"}


def _distinct(tables_dir, table):
    seen, out = set(), []
    for r in pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist():
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def spark_cells(df):
    return {(r["table"], r["row_key"].hex().upper(), r["family"], r["qualifier"]):
            r["value"].hex().upper() for r in df.collect()}


def test_compacted_log_equals_direct_cells(spark, tables):
    direct = spark_cells(records.cell_sink(spark, tables))
    assert spark_cells(compaction.cell_log_compaction(spark, tables)) == direct


def test_document_compaction_equals_upsert(spark, tables):
    direct = {r["id"]: r["source"] for r in records.index_upsert(spark, tables).collect()}
    compacted = {r["id"]: r["source"]
                 for r in compaction.document_compaction(spark, tables).collect()}
    assert compacted == direct


def test_decimal_helper():
    assert _unscaled_bytes(-128) == b"\x80" and _unscaled_bytes(128) == b"\x00\x80"
    assert encode(decimal.Decimal("-1.29"), "decimal2").hex().upper() == "00000002FF7F"


def test_device_rows_round_trip(spark, tables):
    got = {r["device_id"]: r.asDict() for r in records.device_state_rows(spark, tables).collect()}
    want: dict[int, dict] = {}
    order: dict[tuple, tuple] = {}
    for r in _distinct(tables, "device_records"):
        p = r["value"]
        if r["topic"] != "devices" or p is None or p["device_id"] is None:
            continue
        seq = (r["timestamp"], r["partition"], r["offset"])
        row = want.setdefault(p["device_id"], {k: None for k in DEVICE_KINDS})
        for k, v in p.items():
            if v is not None and order.get((p["device_id"], k), seq) <= seq:
                if k == "updated_at":
                    v = v.astimezone(dt.timezone.utc).replace(
                        tzinfo=None, microsecond=v.microsecond // 1000 * 1000)
                row[k] = v
                order[(p["device_id"], k)] = seq
    assert set(got) == set(want)
    for i, row in want.items():
        g = got[i]
        for k, v in row.items():
            if k == "signal_dbm" and v is not None:
                assert struct.pack(">f", g[k]) == struct.pack(">f", v), (i, k)
            elif k == "blob" and v is not None:
                assert bytes(g[k]) == v, (i, k)
            else:
                assert g[k] == v, (i, k, g[k], v)
