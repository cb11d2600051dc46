"""Scalar expressions: sequencer order, key decoding, time text, JSON config."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Log and listing times are written as whole UTC seconds, e.g. 2026-03-01T04:00:00Z.
UTC_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sequencer_order(seq: Column | str) -> Column:
    """Sort key that orders sequencers as unbounded hexadecimal integers.

    The text is upper-cased, a null or empty value counts as zero, and leading
    zeros are removed; a longer digit string is then a larger number and equal
    lengths compare as text. ``conv`` is not used because it overflows beyond
    64 bits. The result is ``struct<len:int, hex:string>``, usable in grouping,
    ordering and ``max``.
    """
    digits = F.ltrim(F.upper(F.coalesce(_col(seq), F.lit(""))), F.lit("0"))
    return F.struct(F.length(digits).alias("len"), digits.alias("hex"))


def version_text(version: Column | str) -> Column:
    """A missing version is the string ``null``, as unversioned buckets report it."""
    return F.coalesce(_col(version), F.lit("null"))


def percent_decode(key: Column | str) -> Column:
    """Decode ``%XX`` escapes like a standard unquote.

    Each ``%XX`` is a byte and the bytes are read as UTF-8, invalid bytes becoming
    U+FFFD. ``+`` stays ``+`` and a ``%`` not followed by two hex digits stays
    ``%``; both are escaped first so that ``url_decode`` (which would turn ``+``
    into a space and reject a stray ``%``) leaves them as they are.
    """
    k = _col(key)
    k = F.regexp_replace(k, "%(?![0-9A-Fa-f]{2})", "%25")
    k = F.regexp_replace(k, r"\+", "%2B")
    return F.url_decode(k)


def parse_utc_seconds(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` text as UTC; null when it does not parse."""
    return F.try_to_timestamp(_col(text), F.lit(UTC_SECONDS_FORMAT))


def format_utc_seconds(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` (the session zone is UTC)."""
    return F.date_format(_col(ts), UTC_SECONDS_FORMAT)


def config_struct(config: Column | str, schema: StructType) -> Column:
    """Read a JSON config text into a struct.

    Text that does not parse gives a struct of nulls, a missing field gives a null
    field, so every reader of inventory configs degrades to null instead of failing.
    """
    return F.from_json(_col(config), schema, {"mode": "PERMISSIVE"})
