"""Text helpers: the blank rule and load-time normalisation.

The source database stores the empty string as NULL, so a blank value is
either NULL or ``''``.  Loaders turn ``''`` into NULL; nothing else changes
(no trimming, no case folding), because the jobs compare text exactly.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def present(column: str | Column) -> Column:
    """NOT NULL and not the empty string; whitespace counts as present."""
    c = F.col(column) if isinstance(column, str) else column
    return c.isNotNull() & (c != F.lit(""))


def blank(column: str | Column) -> Column:
    return ~present(column)


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace ``''`` by NULL in every text column, keeping order and types."""
    cols = [
        F.nullif(F.col(f.name), F.lit("")).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def differs_from(column: str, value: str) -> Column:
    """``column != value`` with SQL semantics: NULL and blank never pass."""
    return present(column) & (F.col(column) != F.lit(value))


def plain_upper(text: str) -> str:
    """``text`` in upper case, without accents and without white space at its ends."""
    letters = unicodedata.normalize("NFD", text.strip())
    return unicodedata.normalize("NFC", "".join(c for c in letters if not unicodedata.category(c).startswith("M"))).upper()


@F.arrow_udf(T.StringType())
def plain_text(values: pa.Array) -> pa.Array:
    """``plain_upper`` of each value, worked out once per distinct value; NULL stays NULL."""
    coded = values.dictionary_encode()
    plain = pa.array([plain_upper(text) for text in coded.dictionary.to_pylist()], pa.string())
    return plain.take(coded.indices)


def digits_only(column: str) -> Column:
    return F.regexp_replace(column, "[^0-9]", "")
