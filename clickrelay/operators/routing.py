"""Delivery routes and the per-route shaping of sink records.

A sink record is an envelope whose ``value`` is a struct payload.  A route sends
the records of one source topic to a target (a cell table or a search index):
it keeps all payload fields (``*``) or a list, drops ignored fields, renames by
aliases, names key fields and a write mode.  Several routes may share a topic;
every one of them applies.

Routes are configuration, held as Python values.  Applying them keeps one scan
of the records: each record is paired with the ids of its topic's routes by a
literal ``CASE`` on the topic, so there is no join and no repeated scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Route:
    route_id: int
    sink: str
    source_topic: str
    target: str
    fields: tuple[str, ...] | None = None
    aliases: tuple[tuple[str, str], ...] = ()
    ignored: tuple[str, ...] = ()
    key_fields: tuple[str, ...] = ()
    write_mode: str = "INSERT"
    index_suffix: str | None = None
    doc_type: str | None = None
    auto_create: bool = False
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def alias_map(self) -> dict[str, str]:
        return dict(self.aliases)

    def output_name(self, source: str) -> str:
        return self.alias_map.get(source, source)

    def document_type(self) -> str:
        return self.doc_type or self.target


def _split_list(text: str | None) -> tuple[str, ...]:
    if not text:
        return ()
    return tuple(p.strip() for p in text.split(",") if p.strip())


def _split_aliases(text: str | None) -> tuple[tuple[str, str], ...]:
    pairs = []
    for part in _split_list(text):
        src, _, dst = part.partition("=")
        if not dst:
            raise ValueError(f"alias {part!r} is not of the form source=target")
        pairs.append((src.strip(), dst.strip()))
    return tuple(pairs)


def route_from_row(row) -> Route:
    fields_text = (row["fields"] or "").strip()
    return Route(
        route_id=int(row["route_id"]), sink=row["sink"], source_topic=row["source_topic"],
        target=row["target"],
        fields=None if fields_text in ("*", "") else _split_list(fields_text),
        aliases=_split_aliases(row["aliases"]), ignored=_split_list(row["ignored"]),
        key_fields=_split_list(row["key_fields"]), write_mode=(row["write_mode"] or "INSERT"),
        index_suffix=row["index_suffix"], doc_type=row["doc_type"],
        auto_create=bool(row["auto_create"]))


def load_routes(routes: DataFrame, sink: str | None = None) -> list[Route]:
    """Routes from a routes table, optionally only those of one sink kind."""
    if sink is not None:
        routes = routes.where(F.col("sink") == sink)
    return sorted((route_from_row(r) for r in routes.toLocalIterator()), key=lambda r: r.route_id)


class SchemaError(ValueError):
    """A route or job names a field the record schema lacks."""


def selected_fields(schema: T.StructType, fields: Sequence[str] | None,
                    ignored: Sequence[str] = (), strict: bool = True) -> list[T.StructField]:
    """Payload fields kept by a selection, in schema order.

    ``fields=None`` keeps all.  A listed field missing from the schema is an
    error in strict mode and skipped otherwise; ignoring an absent field is fine.
    """
    names = [f.name for f in schema.fields]
    if fields is not None:
        missing = [f for f in fields if f not in names]
        if missing and strict:
            raise SchemaError(f"selected fields not in the schema: {missing}")
    wanted = set(names if fields is None else fields)
    return [f for f in schema.fields if f.name in wanted and f.name not in set(ignored)]


def payload_schema(records: DataFrame, payload: str = "value") -> T.StructType:
    dtype = records.schema[payload].dataType
    if not isinstance(dtype, T.StructType):
        raise SchemaError(f"payload column {payload!r} is not a struct")
    return dtype


def select_fields(records: DataFrame, fields: Sequence[str] | None = None,
                  aliases: dict[str, str] | None = None, ignored: Sequence[str] = (),
                  keep: Sequence[str] = ("partition", "offset"), strict: bool = True,
                  payload: str = "value") -> DataFrame:
    """``keep`` columns, then the selected payload fields renamed by ``aliases``."""
    aliases = aliases or {}
    chosen = selected_fields(payload_schema(records, payload), fields, ignored, strict)
    return records.select(*keep, *[F.col(f"{payload}.{f.name}").alias(aliases.get(f.name, f.name))
                                   for f in chosen])


def ignore_fields(records: DataFrame, ignored: Sequence[str],
                  keep: Sequence[str] = ("partition", "offset"), payload: str = "value"
                  ) -> DataFrame:
    """All payload fields except the ignored ones, in schema order."""
    return select_fields(records, None, None, ignored, keep, True, payload)


def any_not_null(cols: Sequence[Column]) -> Column:
    if not cols:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [c.isNotNull() for c in cols])


def drop_empty_records(records: DataFrame, fields: Sequence[str], payload: str = "value"
                       ) -> DataFrame:
    """Records with at least one of ``fields`` not null; the rest are skipped silently."""
    return records.where(any_not_null([F.col(f"{payload}.{f}") for f in fields]))


def validation_reason(records: DataFrame, required: Sequence[str],
                      key_fields: Sequence[str], payload: str = "value") -> Column:
    """'null_payload', 'null_key' or null (valid), checking the schema first."""
    schema = payload_schema(records, payload)
    names = {f.name for f in schema.fields}
    missing = [f for f in (*required, *key_fields) if f not in names]
    if missing:
        raise SchemaError(f"required fields not in the schema: {missing}")
    null_key = F.lit(False) if not key_fields else reduce(
        lambda a, b: a | b, [F.col(f"{payload}.{k}").isNull() for k in key_fields])
    return (F.when(F.col(payload).isNull(), F.lit("null_payload"))
            .when(null_key, F.lit("null_key")))


def validate_records(records: DataFrame, required: Sequence[str], key_fields: Sequence[str],
                     keep: Sequence[str] = ("topic", "partition", "offset"),
                     strict: bool = False, payload: str = "value") -> DataFrame:
    """``keep`` columns and ``reason`` (null when valid); strict mode fails instead."""
    reason = validation_reason(records, required, key_fields, payload)
    checked = records.select(*keep, reason.alias("reason"))
    if not strict:
        return checked
    ok = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(
        F.concat(F.lit("invalid record: "), F.col("reason"))))
    return checked.where(ok)


def route_ids_for_topic(routes: Sequence[Route], topic: Column) -> Column:
    """Array of the ids of the routes whose source topic equals ``topic`` (null if none)."""
    by_topic: dict[str, list[int]] = {}
    for r in routes:
        by_topic.setdefault(r.source_topic, []).append(r.route_id)
    expr = None
    for t, ids in sorted(by_topic.items()):
        branch = F.array(*[F.lit(i) for i in ids])
        expr = F.when(topic == t, branch) if expr is None else expr.when(topic == t, branch)
    return expr if expr is not None else F.lit(None).cast("array<int>")


def attach_routes(records: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """One row per (route, record) for records of a routed topic, with ``route_id``."""
    ids = route_ids_for_topic(routes, F.col("topic"))
    return records.select(F.explode(ids).alias("route_id"), "*")


def route_info(routes: Sequence[Route], route_id: Column, attr: str) -> Column:
    """A literal route attribute looked up by ``route_id``."""
    expr = None
    for r in routes:
        v = F.lit(getattr(r, attr))
        expr = F.when(route_id == r.route_id, v) if expr is None else expr.when(
            route_id == r.route_id, v)
    return expr if expr is not None else F.lit(None)


def unrouted_topics(records: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Topics with records but no route, with their number of records."""
    routed = sorted({r.source_topic for r in routes})
    stray = records.where(~F.col("topic").isin(routed)) if routed else records
    return stray.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))


def require_unrouted_empty(unrouted: DataFrame) -> None:
    """Strict routing: fail when any topic has no route."""
    rows = unrouted.limit(20).collect()
    if rows:
        raise ValueError("records of topics without a route: "
                         + ", ".join(f"{r['topic']} ({r['records']})" for r in rows))
