"""Click messages: parsing, rejects, window totals and the latest-total cell.

A click message is a JSON object ``{"uid": ..., "event_time": "<epoch ms>",
"os_type": ..., "click_count": 3.0}``.  Producers are loose about types, so
``click_count`` may be ``3``, ``3.0``, ``"3"`` or ``3.9`` (all count 3) and
``event_time`` may be digit text or a JSON integer.  Parsing uses Spark's
variant type, which keeps the JSON type of every value, and never a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrelay.functions.cells import encode_int
from clickrelay.functions.json_text import parse_json
from clickrelay.functions.times import epoch_millis, floor_time

CLICK_TOPIC = "user_events"

# Reject reasons, in the order they are tested.
REASONS = ("null_value", "bad_json", "not_object", "missing_uid", "bad_event_time",
           "bad_click_count")

# Text that holds a number and nothing else.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

PARSED_COLUMNS = ("uid", "event_time", "os_type", "click_count")


def _json_text(j: Column, path: str) -> Column:
    """JSON text of the value at ``path`` ('"..."' for strings, 'null', numbers as written)."""
    return F.to_json(F.variant_get(j, path, "variant"))


def classify_clicks(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                    with_value: bool = True) -> DataFrame:
    """``keep`` columns, value, the parsed fields and ``reason`` (null when valid).

    The JSON text is parsed once per row into a variant; the projections are
    stacked so that Catalyst keeps one parse rather than inlining it per field.
    """
    j = F.col("_j")
    parsed = messages.select(*keep, "value", parse_json(F.col("value")).alias("_j"))
    texts = parsed.select(
        *keep, "value", "_j",
        _json_text(j, "$.uid").alias("_uid_text"),
        F.try_variant_get(j, "$.uid", "string").alias("uid"),
        _json_text(j, "$.event_time").alias("_et_text"),
        F.schema_of_variant(F.variant_get(j, "$.event_time", "variant")).alias("_et_type"),
        F.try_variant_get(j, "$.event_time", "string").alias("_et_str"),
        _json_text(j, "$.click_count").alias("_cc_text"),
        F.try_variant_get(j, "$.click_count", "string").alias("_cc_str"),
        F.try_variant_get(j, "$.click_count", "double").alias("_cc_num"),
        F.try_variant_get(j, "$.os_type", "string").alias("os_type"))

    et_text, et_str = F.col("_et_text"), F.col("_et_str")
    # Digit text, or a JSON integer literal: the variant keeps ``5.0`` as a
    # decimal even though its text prints as ``5``, so the type decides.
    et_whole = F.when(et_text.startswith('"'), et_str.rlike(r"^[0-9]+\z")).otherwise(
        F.col("_et_type") == "BIGINT")
    cc_text = F.col("_cc_text")
    cc_number = (F.when(cc_text.startswith('"') & F.col("_cc_str").rlike(NUMBER_TEXT), F.col("_cc_str").try_cast("double"))
                 .when(cc_text.rlike("^-?[0-9]"), F.col("_cc_num")))
    typed = texts.select(
        *keep, "value", "_j", "_uid_text", "_et_text", "_cc_text", "uid", "os_type",
        F.when(et_whole, et_str.try_cast("long")).alias("_et_ms"),
        cc_number.try_cast("int").alias("click_count"))

    uid_ok = F.col("_uid_text").startswith('"') & (F.col("uid") != "")
    value = F.col("value")
    reason = (F.when(value.isNull(), F.lit("null_value"))
              .when(j.isNull(), F.lit("bad_json"))
              .when(~value.rlike(r"^[ \t\r\n]*\{"), F.lit("not_object"))
              .when(F.col("_uid_text").isNull() | ~uid_ok, F.lit("missing_uid"))
              .when(F.col("_et_ms").isNull(), F.lit("bad_event_time"))
              .when(F.col("click_count").isNull(), F.lit("bad_click_count")))
    fields = [F.col("uid"), F.timestamp_millis("_et_ms").alias("event_time"),
              F.col("os_type"), F.col("click_count"), reason.alias("reason")]
    if with_value:
        fields.insert(0, F.col("value"))
    # ``inline`` of a one-element array is a Generate node, which a later filter
    # on ``reason`` cannot be pushed through.  Without it Catalyst substitutes the
    # whole classification into the filter and parses each message many times.
    return typed.select(*keep, F.inline(F.array(F.struct(*fields))))


def parse_clicks(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                 on_error: str = "fail") -> DataFrame | tuple[DataFrame, DataFrame]:
    """Typed click events from click messages.

    ``on_error="fail"`` raises inside the job on the first bad message (the
    default, as a producer bug should stop delivery); ``"split"`` returns
    ``(valid, rejects)``; ``"drop"`` returns only the valid rows.
    """
    if on_error == "drop":
        parsed = classify_clicks(messages, keep, with_value=False)
        return parsed.where(F.col("reason").isNull()).select(*keep, *PARSED_COLUMNS)
    parsed = classify_clicks(messages, keep)
    valid = parsed.where(F.col("reason").isNull()).select(*keep, *PARSED_COLUMNS)
    rejects = parsed.where(F.col("reason").isNotNull()).select(*keep, "reason", "value")
    if on_error == "split":
        return valid, rejects
    if on_error != "fail":
        raise ValueError(f"on_error must be fail, split or drop, not {on_error!r}")
    ok = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("bad click message: "), F.col("reason"))))
    return parsed.where(ok).select(*keep, *PARSED_COLUMNS)


def windowed_clicks(clicks: DataFrame, seconds: int = 5, time_col: str = "event_time"
                    ) -> DataFrame:
    """Sum of click_count per uid and tumbling window (epoch-aligned, half-open)."""
    w = F.window(time_col, f"{seconds} seconds")
    return (clicks.groupBy("uid", w.alias("w"))
            .agg(F.sum(F.col("click_count").cast("long")).alias("clicks"))
            .select("uid", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "clicks"))


def distinct_window_totals(clicks: DataFrame, seconds: int = 5, time_col: str = "event_time",
                           envelope: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Clicks of distinct envelopes summed per uid and tumbling window.

    Two shuffles, each after a map-side partial aggregate: the dedup collapses
    copies of an envelope before its exchange, and the window sum collapses a
    (uid, window) before its own.  So neither a much-repeated envelope nor a
    user whose clicks crowd one window ends up whole in one task.
    """
    start = floor_time(time_col, seconds)
    keyed = clicks.select("uid", start.alias("window_start"), *envelope,
                          F.col("click_count").cast("long").alias("click_count"))
    return (keyed.distinct().groupBy("uid", "window_start")
            .agg(F.sum("click_count").alias("clicks"))
            .select("uid", "window_start",
                    F.timestamp_micros(F.unix_micros("window_start") + F.lit(seconds * 1_000_000))
                    .alias("window_end"), "clicks"))


def sliding_sums(df: DataFrame, keys: list[str], time_col: str, value: Column | None,
                 length_s: int, slide_s: int, out: str) -> DataFrame:
    """Per key, the sum of ``value`` (or the row count) over sliding windows.

    Rows are first summed into panes of ``slide_s`` seconds, so a row is
    touched once; each pane then feeds the ``length_s / slide_s`` windows that
    cover it.  This replaces Spark's per-row window expansion, which copies
    every row once per window.
    """
    if length_s % slide_s:
        w = F.window(time_col, f"{length_s} seconds", f"{slide_s} seconds")
        agg = F.sum(value) if value is not None else F.count(F.lit(1))
        return (df.groupBy(*keys, w.alias("w")).agg(agg.cast("long").alias(out))
                .select(*keys, F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), out))
    agg = F.sum(value) if value is not None else F.count(F.lit(1))
    panes = df.groupBy(*keys, floor_time(time_col, slide_s).alias("_pane")).agg(
        agg.cast("long").alias("_n"))
    return spread_panes(panes, keys, length_s, slide_s, out)


def sliding_clicks(clicks: DataFrame, length_s: int = 150, slide_s: int = 10,
                   time_col: str = "event_time",
                   envelope: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Per uid, click_count of distinct envelopes summed over sliding windows.

    Windows are ``length_s`` long and start every ``slide_s``.  Distinct clicks
    are summed into panes of ``slide_s`` and the pane sums spread over the
    windows covering them; every shuffle follows a map-side partial aggregate.
    """
    if length_s % slide_s:
        distinct = clicks.select("uid", time_col, *envelope, "click_count").distinct()
        return sliding_sums(distinct, ["uid"], time_col,
                            F.col("click_count").cast("long"), length_s, slide_s, "clicks")
    return spread_panes(pane_clicks(clicks, slide_s, time_col, envelope), ["uid"], length_s, slide_s, "clicks")


def pane_clicks(clicks: DataFrame, seconds: int, time_col: str = "event_time",
                envelope: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Clicks of distinct envelopes (``_n``) per uid and pane of ``seconds`` (``_pane``)."""
    keyed = clicks.select("uid", floor_time(time_col, seconds).alias("_pane"), *envelope,
                          F.col("click_count").cast("long").alias("click_count"))
    return keyed.distinct().groupBy("uid", "_pane").agg(F.sum("click_count").alias("_n"))


def spread_panes(panes: DataFrame, keys: list[str], length_s: int, slide_s: int,
                 out: str) -> DataFrame:
    """Sum pane totals ``_n`` (pane start ``_pane``) into the windows that cover each pane.

    Keys and panes are unique.  Panes are shuffled and sorted, never windows: the
    first pane of a window adds up the panes after it, so the windows leave the task
    as they are made.
    """
    step, reach = slide_s * 1_000_000, (length_s - slide_s) * 1_000_000
    by_time = Window.partitionBy(*keys).orderBy("_at")
    at = F.unix_micros("_pane").alias("_at")
    near = panes.select(*keys, at, F.struct(at, "_n").alias("_sum")).select(
        *keys, "_at", F.lag("_at").over(by_time).alias("_before"),
        F.collect_list("_sum").over(by_time.rangeBetween(0, reach)).alias("_panes"))
    # Earlier windows that cover this pane begin with the pane before it.
    first = F.greatest(F.col("_at") - reach, F.col("_before") + step)
    windows = near.select(*keys, "_panes", F.explode(F.sequence(first, F.col("_at"), F.lit(step))).alias("_start"))
    total = F.aggregate("_panes", F.lit(0).cast("long"),
                        lambda t, pane: t + F.when(pane["_at"] <= F.col("_start") + reach, pane["_n"]).otherwise(0))
    return windows.select(*keys, F.timestamp_micros("_start").alias("window_start"),
                          F.timestamp_micros(F.col("_start") + F.lit(length_s * 1_000_000)).alias("window_end"),
                          total.alias(out))


def latest_window_totals(window_totals: DataFrame) -> DataFrame:
    """Per uid, the total of its latest window (largest window_start).

    Both aggregates have fixed-width buffers, so Spark keeps a hash aggregate
    with a map-side partial step.
    """
    return (window_totals.groupBy("uid")
            .agg(F.max("window_start").alias("window_start"),
                 F.max_by("clicks", "window_start").alias("total")))


def click_stat_cells(latest: DataFrame, table: str | None = None, family: str = "Stat",
                     qualifier: str = "ClickStat") -> DataFrame:
    """One cell per uid holding its total as a 4-byte big-endian int.

    A total outside the int range fails the job rather than wrapping.
    """
    total = F.col("total")
    checked = F.when((total > 2147483647) | (total < -2147483648),
                     F.raise_error(F.concat(F.lit("click total out of int range for uid "),
                                            F.col("uid")))).otherwise(total).cast("int")
    cols = []
    if table is not None:
        cols.append(F.lit(table).alias("table"))
    cols += [F.encode("uid", "UTF-8").alias("row_key"), F.lit(family).alias("family"),
             F.lit(qualifier).alias("qualifier"), encode_int(checked).alias("value")]
    return latest.select(*cols, "uid", "window_start", "total")


def click_message_json(clicks: DataFrame) -> Column:
    """Keyless click message text: event_time as epoch-ms text, os_type null kept."""
    return F.to_json(F.struct(
        F.col("uid"),
        epoch_millis("event_time").cast("string").alias("event_time"),
        F.col("os_type"),
        F.col("click_count"),
    ), {"ignoreNullFields": "false"})
