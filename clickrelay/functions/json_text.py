"""Strict parsing of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "end of text"


def parse_json(text: Column) -> Column:
    """``text`` as a variant, or null if it is not one whole JSON value.

    Spark's own parser stops after the first value and accepts what follows.  Here
    the text is parsed as the first element of a list whose second one is known, so
    trailing text and joined objects give null.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    # The lambda binds the parsed list, which is then parsed once.
    return F.get(F.transform(F.array(parsed), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == _END, F.variant_get(v, "$[0]", "variant"))), F.lit(0))
