"""Field specs: map a raw table onto a declared schema.

A spec is a list of ``(output name, source field, type)``.  ``String`` keeps the
text unchanged; ``Long`` accepts whole decimal numbers with an optional sign,
given as text or as numbers, and gives null for anything else (``''``, ``n/a``).
A source field missing from the input is an error when the job is built.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class FieldSpec:
    name: str
    source: str
    type: str  # "String" or "Long"


# The page-view schema: session id, epoch-ms time, user, url, seconds on page, referrer.
PAGE_VIEW_SPEC = (
    FieldSpec("sessionid", "sessionid", "String"),
    FieldSpec("timestamp", "timestamp", "Long"),
    FieldSpec("userid", "userid", "String"),
    FieldSpec("pageurl", "pageurl", "String"),
    FieldSpec("visittime", "visittime", "String"),
    FieldSpec("referrer", "referrer", "String"),
)


def _as_long(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("long")
    text = c.cast("string")
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))


def _as_string(c: Column, dtype: T.DataType) -> Column:
    return c if isinstance(dtype, T.StringType) else c.cast("string")


_CONVERTERS = {"String": _as_string, "Long": _as_long}


def apply_field_spec(df: DataFrame, spec: Sequence[FieldSpec]) -> DataFrame:
    """One output row per input row, columns in spec order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [s.source for s in spec if s.source not in types]
    if missing:
        raise ValueError(f"spec sources missing from the input: {missing}")
    unknown = [s.type for s in spec if s.type not in _CONVERTERS]
    if unknown:
        raise ValueError(f"unsupported spec types: {unknown}")
    return df.select(*[_CONVERTERS[s.type](F.col(s.source), types[s.source]).alias(s.name)
                       for s in spec])


MAX_SPEC_FIELDS = 10_000


def read_field_spec_xml(spark, path: str) -> list[FieldSpec]:
    """A spec from ``<field name="out" type="Long">source</field>`` elements, in file order."""
    raw = (spark.read.format("xml").option("rowTag", "field")
           .option("valueTag", "_source").schema("_name string, _type string, _source string")
           .load(path))
    rows = raw.select("_name", "_type", F.trim("_source").alias("_source"),
                      F.monotonically_increasing_id().alias("_pos")) \
        .orderBy("_pos").limit(MAX_SPEC_FIELDS + 1).collect()
    if len(rows) > MAX_SPEC_FIELDS:
        raise ValueError(f"field spec holds more than {MAX_SPEC_FIELDS} fields")
    return [FieldSpec(r["_name"], r["_source"], r["_type"]) for r in rows]
