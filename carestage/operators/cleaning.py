"""Table-level cleaning operators.

Each operator rewrites a set of columns in one ``select``/``withColumns``
projection, so chaining several still compiles to a single narrow stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestage import functions as cf
from carestage.schemas import AUDIT_COLUMNS


def project_with_audit(df: DataFrame, cols: Iterable[Column | str]) -> DataFrame:
    """Keep the two audit columns first and unchanged, then ``cols``."""
    return df.select(*[F.col(a) for a in AUDIT_COLUMNS], *cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names with spaces or odd spelling are fine."""
    return df.withColumnsRenamed(dict(mapping))


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add literal columns."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def _apply(df: DataFrame, cols: Iterable[str], rule) -> DataFrame:
    return df.withColumns({c: rule(F.col(c)) for c in cols})


def trim_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip outer ASCII spaces from each column."""
    return _apply(df, cols, cf.trim_spaces)


def empty_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """NULL or ``''`` gives NULL; other text is trimmed."""
    return _apply(df, cols, cf.blank_to_null)


def parse_integers(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Text to bigint, rounding half away from zero; bad text gives NULL."""
    return _apply(df, cols, cf.parse_integer)


def parse_floats(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Text to double; blank or bad text gives NULL."""
    return _apply(df, cols, cf.parse_double)


def decode_flags(df: DataFrame, cols: Iterable[str], yes: str, no: str) -> DataFrame:
    """Exact ``yes``/``no`` tokens to true/false, anything else NULL."""
    return _apply(df, cols, lambda c: cf.decode_flag(c, yes, no))


def flag_equals(df: DataFrame, cols: Iterable[str], token: str) -> DataFrame:
    """True for exactly ``token``, otherwise false (NULL included)."""
    return _apply(df, cols, lambda c: cf.flag_equals(c, token))


def flag_present(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """True when the value is not NULL."""
    return _apply(df, cols, cf.flag_present)


def add_hash_key(df: DataFrame, name: str, cols: Iterable[str]) -> DataFrame:
    """MD5 of the trimmed parts joined by ``|``; NULL if any part is NULL."""
    return df.withColumn(name, cf.hash_key(*cols))
