"""Wire-encoded columns back to logical types.

Record formats often carry logical values in primitive form: a decimal as the
big-endian two's-complement bytes of its unscaled value, a date as days since
1970-01-01, a time of day as milliseconds, a timestamp as epoch milliseconds.
These decoders are column expressions; nulls stay null and other columns pass
through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrelay.functions.cells import decimal_of_bytes, time_of_day_text

_MAX_UNSCALED_BYTES = 16


def decimal_from_unscaled_bytes(c: Column, precision: int, scale: int) -> Column:
    """Decimal of big-endian two's-complement unscaled bytes (up to 16 bytes, which hold 38 digits)."""
    too_long = F.length(c) > _MAX_UNSCALED_BYTES
    return F.when(c.isNull(), F.lit(None)).when(
        too_long, F.raise_error(F.lit("unscaled decimal longer than 16 bytes"))).otherwise(decimal_of_bytes(c, precision, scale))


def date_from_days(c: Column) -> Column:
    return F.date_from_unix_date(c.cast("int"))


def timestamp_from_millis(c: Column) -> Column:
    return F.timestamp_millis(c.cast("long"))


def normalize_logical_types(df: DataFrame, decimals: Mapping[str, tuple[int, int]] = {},
                            dates: Sequence[str] = (), times: Mapping[str, str] = {},
                            timestamps_ms: Sequence[str] = ()) -> DataFrame:
    """Decode the named columns in place; ``times`` maps a source to its text column."""
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in decimals:
            p, s = decimals[name]
            out.append(decimal_from_unscaled_bytes(c, p, s).alias(name))
        elif name in dates:
            out.append(date_from_days(c).alias(name))
        elif name in times:
            out.append(time_of_day_text(c).alias(times[name]))
        elif name in timestamps_ms:
            out.append(timestamp_from_millis(c).alias(name))
        else:
            out.append(c)
    return df.select(*out)
