"""Column expressions for cleaning landed text.

Every rule is a plain ``Column`` built from Spark's built-in functions, so a
staging projection stays inside whole-stage code generation and works the
same on a batch or a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnLike) -> Column:
    """Strip leading and trailing ASCII spaces only; tabs and NBSP stay."""
    return F.trim(_col(c), F.lit(" "))


def blank_to_null(c: ColumnLike) -> Column:
    """NULL or exactly ``''`` gives NULL, anything else is trimmed.

    The emptiness test runs before the trim, so a value of spaces only
    becomes ``''`` rather than NULL.
    """
    c = _col(c)
    return F.when(c != F.lit(""), trim_spaces(c))


def parse_integer(c: ColumnLike) -> Column:
    """Text holding a decimal number, rounded half away from zero, as bigint.

    Surrounding white space and an exponent are accepted.  Anything else,
    blank text, or a value outside the 64-bit range gives NULL.  The cast
    goes through ``decimal(38,0)`` because a direct cast turns ``'12.0'``
    into NULL; both steps are ``try_cast`` so ANSI mode never raises.
    """
    return _col(c).try_cast("decimal(38,0)").try_cast("bigint")


def parse_double(c: ColumnLike) -> Column:
    """Text parsed as a 64-bit float; blank or malformed text gives NULL.

    Hexadecimal numbers and the type suffixes d and f, which a cast takes for
    numbers, are malformed here.
    """
    c = _col(c)
    return F.when(~c.rlike(r"(?i)0x|[0-9.][df]\s*$"), c.try_cast("double"))


def decode_flag(c: ColumnLike, yes: str, no: str) -> Column:
    """Exactly ``yes`` gives true, exactly ``no`` false, anything else NULL.

    Tokens are neither trimmed nor case-folded.
    """
    c = _col(c)
    return F.when(c == F.lit(yes), F.lit(True)).when(c == F.lit(no), F.lit(False))


def flag_equals(c: ColumnLike, token: str) -> Column:
    """True for exactly ``token``; false for anything else, NULL included."""
    return _col(c).eqNullSafe(F.lit(token))


def flag_present(c: ColumnLike) -> Column:
    """True whenever the value is not NULL, whatever the text says."""
    return _col(c).isNotNull()


def hash_key(*parts: ColumnLike, sep: str = "|") -> Column:
    """Lowercase hex MD5 of the trimmed parts joined by ``sep``.

    ``concat`` (not ``concat_ws``) keeps the NULL: a key with a missing part
    is NULL rather than a hash of the remaining parts.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(trim_spaces(p))
    return F.md5(F.concat(*pieces))


def pad_provider_id(c: ColumnLike, width: int = 6) -> Column:
    """Left-pad an all-digit id shorter than ``width`` with zeros.

    Sheets exported through number-typed cells lose leading zeros
    (``10001`` for ``010001``); padding lets both spellings match.  Other
    text is returned unchanged.
    """
    c = _col(c)
    return F.when(
        c.rlike("^[0-9]+$") & (F.length(c) < width), F.lpad(c, width, "0")
    ).otherwise(c)


def number_as_provider_id(c: ColumnLike, width: int = 6) -> Column:
    """A numeric provider id as text, left-padded with zeros to ``width``."""
    s = _col(c).cast("string")
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)


def is_blank_ascii(c: ColumnLike) -> Column:
    """True for non-NULL text that is empty after removing ASCII spaces."""
    return trim_spaces(c) == F.lit("")


def repeatable_uuid(*cols: ColumnLike) -> Column:
    """A UUID-shaped id derived from the given columns (same input, same id)."""
    h = F.md5(F.to_json(F.struct(*[_col(c) for c in cols])))
    parts = [F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *parts)


def category(c: ColumnLike, missing: str = "(blank)") -> Column:
    """A text category for model features: NULL or blank becomes ``missing``."""
    c = _col(c)
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(missing)).otherwise(c)


def is_json_object(c: ColumnLike) -> Column:
    """True if text is exactly one JSON object, with nothing before or after it.

    Spark's JSON functions stop reading at the end of the first value, so the
    text is also read as a member of an object that goes on after it, with the
    text's own hash.
    """
    c = _col(c)
    mark = F.xxhash64(c)
    inside = F.from_json(F.concat(F.lit('{"v":'), c, F.lit(',"end":'), mark.cast("string"), F.lit("}")), "end bigint")["end"]
    return F.coalesce(F.json_object_keys(c).isNotNull() & (inside == mark), F.lit(False))
