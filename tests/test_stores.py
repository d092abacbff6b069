"""What jobs write: cells, rejects, topic files and word documents, read back from their stores; and a log of deliveries that stays short."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrelay.functions.cells import decode_value, encode_value
from clickrelay.operators.logical_types import decimal_from_unscaled_bytes
from clickrelay.plans import records
from clickrelay.sinks import batch_log
from clickrelay.sinks.tables import CellStore
from clickrelay.sources.envelopes import read_table


def test_cells_are_written_once(spark, sf0001, tmp_path):
    store = CellStore(spark, str(tmp_path / "cells"), "orc")
    first = sorted(map(tuple, records.cell_sink(spark, sf0001, store=store).collect()))
    assert first and sorted(map(tuple, records.cell_sink(spark, sf0001, store=store).collect())) == first


@pytest.mark.parametrize("kind, values", [
    ("decimal(38,2)", ["0", "-0.01", "123456789012345678901234567890123456.78", "-999999999999999999999999999999999999.99", "184467440737095516.15", "184467440737095516.16", "-184467440737095516.17"]),
    ("decimal(38,0)", ["9" * 38, "-" + "9" * 38, "18446744073709551616", "-1", "9223372036854775808"]),
    ("decimal(12,2)", ["12.34", "-0.05", "9999999999.99"]), ("decimal(30,18)", ["-1.000000000000000001", "0.000000000000000009"])])
def test_decimals_keep_all_digits(spark, kind, values):
    dtype = T._parse_datatype_string(kind)
    frame = spark.createDataFrame([(Decimal(v),) for v in [*values]] + [(None,)], f"d {kind}")
    cells = frame.select("d", encode_value(F.col("d"), dtype).alias("cell"))
    for r in cells.select("d", "cell", decode_value(F.col("cell"), dtype).alias("back"),
                          decimal_from_unscaled_bytes(F.expr("substring(cell, 5)"), dtype.precision, dtype.scale).alias("wire")).collect():
        assert r.d == r.back == r.wire
        if r.d is not None:
            unscaled = int(r.d.scaleb(dtype.scale, context=__import__("decimal").Context(prec=60)))
            assert bytes(r.cell[4:]) == unscaled.to_bytes((unscaled if unscaled >= 0 else ~unscaled).bit_length() // 8 + 1, "big", signed=True)


def test_log_of_deliveries_is_folded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_log, "FOLDED_BATCHES", 3)
    path = str(tmp_path / "seen")

    def fresh(n, offsets):
        batch = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
        return sorted(r.offset for r in batch_log.first_deliveries(batch, path, n).collect())

    seen = set()
    for n in range(8):
        offsets = [n * 40_000, n * 40_000 + 1, n * 40_000 + 1, max(0, n - 6) * 40_000]      # the last one is a late copy
        assert fresh(n, offsets) == sorted(set(offsets) - seen)
        assert fresh(n, offsets) == sorted(set(offsets) - seen)                              # a replay gives the same
        seen |= set(offsets)
    assert {name.split(".")[0] for name in os.listdir(path + "_rollups")} == {"upto=2", "upto=5"}
    assert fresh(8, []) == []
