"""Byte encodings of typed values for wide-column cells, and row keys.

The layouts are the ones wide-column stores use for their typed byte helpers:

* boolean: one byte, ``FF`` for true and ``00`` for false
* byte, short, int, long: 1, 2, 4 or 8 bytes, big-endian two's complement
* float, double: the IEEE 754 bit pattern, big-endian
* string: UTF-8; binary: unchanged
* decimal: a 4-byte scale, then the shortest big-endian two's-complement
  unscaled value (``12.34`` is ``00000002 04D2``)
* date: 4-byte days since 1970-01-01
* time of day (an int of milliseconds tagged as time): text ``HH:mm:ss.SSS+0000``
* timestamp: UTF-8 text ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` in UTC

Everything is a JVM-side column expression chosen once from the schema, so the
encoders stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrelay.functions.times import ISO_MILLIS, utc_text

TIME_OF_DAY_TEXT = "HH:mm:ss.SSS"

_INT_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}
#: Scales up to here keep every digit while the unscaled value is made.
_MAX_DECIMAL_SCALE = 18
_HALF = 1 << 64

# Types a row key part may have: the nine primitive kinds.
KEY_TYPES = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType,
             T.FloatType, T.DoubleType, T.StringType, T.BinaryType)


class UnsupportedTypeError(TypeError):
    """A field type that has no cell encoding (struct, array, map, ...)."""


def _fixed_width(c: Column, width: int) -> Column:
    """Two's-complement big-endian bytes of integral ``c`` in ``width`` bytes."""
    digits = F.lpad(F.hex(c.cast("long")), 16, "0")
    return F.unhex(F.substring(digits, 17 - 2 * width, 2 * width))


def encode_long(c: Column) -> Column:
    return _fixed_width(c, 8)


def encode_int(c: Column) -> Column:
    return _fixed_width(c, 4)


def _float_bits(c: Column, double: bool) -> Column:
    """IEEE 754 bits through the JVM's raw bit conversion (null stays null)."""
    if double:
        bits = F.call_function("reflect", F.lit("java.lang.Double"),
                               F.lit("doubleToRawLongBits"), c.cast("double"))
        width = 8
    else:
        bits = F.call_function("reflect", F.lit("java.lang.Float"),
                               F.lit("floatToRawIntBits"), c.cast("float"))
        width = 4
    return F.when(c.isNotNull(), _fixed_width(bits.cast("long"), width))


def _decimal(number: int) -> Column:
    return F.lit(str(number)).cast("decimal(38,0)")


def _two_halves(unscaled: Column) -> Column:
    """32 hex digits of a whole decimal(38,0) in 128-bit two's complement."""
    # A negative number has the inverted bits of the number below its absolute value.
    size = F.when(unscaled < 0, _decimal(-1) - unscaled).otherwise(unscaled).cast("decimal(38,0)")
    low = size % _decimal(_HALF)
    high = ((size - low) / _decimal(_HALF)).cast("decimal(38,0)")
    low = F.when(low >= _decimal(_HALF // 2), low - _decimal(_HALF)).otherwise(low)
    digits = F.concat(*[F.lpad(F.hex(half.cast("long")), 16, "0") for half in (high, low)])
    return F.when(unscaled < 0, _inverted(digits)).otherwise(digits)


def _inverted(digits: Column) -> Column:
    """Hex digits with all bits inverted."""
    return F.translate(digits, "0123456789ABCDEF", "FEDCBA9876543210")


def decimal_of_bytes(c: Column, precision: int, scale: int) -> Column:
    """The decimal of big-endian two's-complement unscaled bytes, up to 16 of them."""
    digits = F.hex(c)
    negative = F.substring(digits, 1, 1) >= "8"
    digits = F.lpad(F.when(negative, _inverted(digits)).otherwise(digits), 32, "0")
    high, low = (F.conv(F.substring(digits, at, 16), 16, 10).cast("decimal(38,0)") for at in (1, 17))
    size = (high * _decimal(_HALF) + low).cast("decimal(38,0)")
    size = F.when(negative, size + 1).otherwise(size).cast("decimal(38,0)").cast("string")
    # The point is set in the text: a division would round the last digits away.
    text = F.lpad(size, F.greatest(F.length(size), F.lit(scale + 1)), F.lit("0"))
    cut = F.length(text) - scale
    text = F.concat(F.when(negative, "-").otherwise(""), F.substring(text, F.lit(1), cut), F.lit("."), F.substring(text, cut + 1, F.lit(scale)))
    return text.cast(f"decimal({precision},{scale})")


def unscaled_bytes(c: Column, dtype: T.DecimalType) -> Column:
    """Shortest big-endian two's-complement bytes of a decimal's unscaled value."""
    if dtype.precision <= 18:
        unscaled = (c * F.lit(10 ** dtype.scale)).cast("long") if dtype.scale else c.cast("long")
        digits = F.lpad(F.hex(unscaled), 16, "0")
    elif dtype.scale > _MAX_DECIMAL_SCALE:
        raise UnsupportedTypeError(f"decimal({dtype.precision},{dtype.scale}) has more than {_MAX_DECIMAL_SCALE} decimal places")
    else:
        whole = F.when(c < 0, F.ceil(c)).otherwise(F.floor(c))
        unscaled = (whole.cast("decimal(38,0)") * F.lit(10 ** dtype.scale) + ((c - whole) * F.lit(10 ** dtype.scale)).cast("decimal(38,0)")).cast("decimal(38,0)")
        digits = _two_halves(unscaled)
    # Drop sign-only leading bytes but keep the sign bit.
    digits = F.regexp_replace(digits, "^(00)+(?=[0-7])", "")
    digits = F.regexp_replace(digits, "^(FF)+(?=[89A-F])", "")
    return F.unhex(digits)


def _decimal_bytes(c: Column, dtype: T.DecimalType) -> Column:
    scale = F.unhex(F.lit(f"{dtype.scale:08X}"))
    return F.concat(scale, unscaled_bytes(c, dtype))


def is_time_of_day(field: T.StructField) -> bool:
    """An int field of milliseconds of the day, tagged ``logical: time`` in metadata."""
    return isinstance(field.dataType, T.IntegerType) and field.metadata.get("logical") == "time"


def time_of_day_text(ms: Column) -> Column:
    """``HH:mm:ss.SSS`` text of an int of milliseconds of the day."""
    ntz = F.timestamp_add("MILLISECOND", ms.cast("long"),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(ntz, TIME_OF_DAY_TEXT)


def encode_value(c: Column, field: T.StructField | T.DataType) -> Column:
    """Cell bytes of column ``c`` whose type is ``field``; null stays null."""
    dtype = field.dataType if isinstance(field, T.StructField) else field
    if isinstance(field, T.StructField) and is_time_of_day(field):
        return F.encode(F.concat(time_of_day_text(c), F.lit("+0000")), "UTF-8")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.unhex(F.lit("FF"))).when(~c, F.unhex(F.lit("00")))
    for kind, width in _INT_WIDTH.items():
        if isinstance(dtype, kind):
            return _fixed_width(c, width)
    if isinstance(dtype, T.DoubleType):
        return _float_bits(c, double=True)
    if isinstance(dtype, T.FloatType):
        return _float_bits(c, double=False)
    if isinstance(dtype, T.StringType):
        return F.encode(c, "UTF-8")
    if isinstance(dtype, T.BinaryType):
        return c
    if isinstance(dtype, T.DecimalType):
        return _decimal_bytes(c, dtype)
    if isinstance(dtype, T.DateType):
        return _fixed_width(F.unix_date(c), 4)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        ts = c if isinstance(dtype, T.TimestampType) else c.cast("timestamp")
        return F.encode(utc_text(ts, ISO_MILLIS), "UTF-8")
    raise UnsupportedTypeError(f"no cell encoding for type {dtype.simpleString()}")


def check_encodable(schema: T.StructType, fields: Sequence[str] | None = None) -> None:
    """Fail before running when a field has no cell encoding."""
    for f in schema.fields:
        if fields is not None and f.name not in fields:
            continue
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            raise UnsupportedTypeError(
                f"field {f.name!r} of type {f.dataType.simpleString()} cannot be a cell")
        encode_value(F.lit(None), f)


def check_key_types(schema: T.StructType, key_fields: Sequence[str]) -> None:
    """Key fields must exist and be one of the nine primitive types."""
    by_name = {f.name: f for f in schema.fields}
    for name in key_fields:
        if name not in by_name:
            raise ValueError(f"key field {name!r} is not in the schema")
        if not isinstance(by_name[name].dataType, KEY_TYPES):
            raise UnsupportedTypeError(
                f"key field {name!r} has non-primitive type {by_name[name].dataType.simpleString()}")


def row_key_coordinates(topic: Column, partition: Column, offset: Column,
                        delimiter: str = "|") -> Column:
    """Row key ``topic|partition|offset`` as UTF-8 bytes."""
    return F.encode(F.concat_ws(delimiter, topic, partition.cast("string"),
                                offset.cast("string")), "UTF-8")


def row_key_from_parts(parts: Sequence[tuple[Column, T.DataType]],
                       delimiter: str = "\n") -> Column:
    """Encoded key parts joined by ``delimiter`` bytes, in the given order.

    Parts are not escaped, so different keys can give the same bytes when a
    part contains the delimiter.  A null part makes the whole key null, which
    callers treat as a rejected record.
    """
    sep = F.encode(F.lit(delimiter), "UTF-8")
    pieces: list[Column] = []
    for i, (c, dtype) in enumerate(parts):
        if i:
            pieces.append(sep)
        pieces.append(encode_value(c, dtype))
    return F.concat(*pieces)


def _signed(hex_digits: Column, width: int) -> Column:
    """Signed value of ``width`` big-endian bytes given as hex digits."""
    negative = F.substring(hex_digits, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F")
    padded = F.when(negative, F.lpad(hex_digits, 16, "F")).otherwise(F.lpad(hex_digits, 16, "0"))
    return F.conv(padded, 16, -10).cast("long")


def decode_value(b: Column, field: T.StructField | T.DataType) -> Column:
    """The typed value of cell bytes ``b`` written by ``encode_value`` for this type."""
    dtype = field.dataType if isinstance(field, T.StructField) else field
    digits = F.hex(b)
    if isinstance(dtype, T.BooleanType):
        return F.when(b.isNotNull(), digits != "00")
    for kind, width in _INT_WIDTH.items():
        if isinstance(dtype, kind):
            return _signed(digits, width).cast(dtype)
    if isinstance(dtype, T.DoubleType):
        return F.when(b.isNotNull(), F.call_function(
            "reflect", F.lit("java.lang.Double"), F.lit("longBitsToDouble"),
            _signed(digits, 8)).cast("double"))
    if isinstance(dtype, T.FloatType):
        return F.when(b.isNotNull(), F.call_function(
            "reflect", F.lit("java.lang.Float"), F.lit("intBitsToFloat"),
            _signed(digits, 4).cast("int")).cast("float"))
    if isinstance(dtype, T.StringType):
        return F.decode(b, "UTF-8")
    if isinstance(dtype, T.BinaryType):
        return b
    if isinstance(dtype, T.DecimalType):
        return decimal_of_bytes(F.substring(b, F.lit(5), F.length(b)), dtype.precision, dtype.scale)
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(_signed(digits, 4).cast("int"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        ntz = F.to_timestamp_ntz(F.decode(b, "UTF-8"), F.lit(ISO_MILLIS))
        micros = F.timestamp_diff("MICROSECOND",
                                  F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ntz)
        return F.timestamp_micros(micros).cast(dtype)
    raise UnsupportedTypeError(f"no cell decoding for type {dtype.simpleString()}")
