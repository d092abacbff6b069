"""Tokenising message text.

Text is split at every single space (U+0020) only; tabs and newlines stay inside
tokens.  The split follows the JVM's ``String.split``: leading and inner empty
tokens are kept, trailing ones dropped.  So empty text is one empty token and
text of spaces only has no token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(text: Column) -> Column:
    """Array of the space-separated tokens of ``text`` (null text gives null)."""
    trimmed = F.regexp_replace(text, " +\\z", "")
    return (F.when(text.isNull(), F.lit(None))
            .when(text == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
