"""Text helpers: Unicode normalisation, composer keys and titles."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form, batch by batch through Arrow.

    Spark SQL has no Unicode normalisation function; this is the one small
    per-value Python helper the catalog jobs need.
    """
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def composer_key(composer: Column) -> Column:
    """Spelling-insensitive composer key: NFC, trimmed, single spaces, lower case."""
    collapsed = F.regexp_replace(nfc(composer), r"\s+", " ")
    return F.lower(F.trim(collapsed))


def full_title(composition: Column, movement: Column) -> Column:
    """Composition, one space, movement; null when either part is null."""
    return F.concat(composition, F.lit(" "), movement)


def search_text(text: Column) -> Column:
    """A logged search text as users meant it: NFC with outer spaces removed."""
    return F.trim(nfc(text))


def text_words(text: Column) -> Column:
    """The distinct words of a text: its longest runs of letters, marks and numbers, in NFC and lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(nfc(text)), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1)))
