"""Version listing exports as CSV (all versions and delete markers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.sources.tables import use_utc
from stratalog.functions import parse_utc_seconds, percent_decode
from stratalog.schemas import VERSION_CSV

LISTING_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
                       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                       "mode": "PERMISSIVE", "nullValue": "\u0000"}


def _bool(c: str):
    v = F.lower(F.col(c))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def read_version_listing(spark: SparkSession, path: str, decode: bool = True,
                         plus_is_space: bool = False) -> DataFrame:
    """Read a listing CSV with header into typed rows, keys percent-decoded.

    Every cell is read as text with a declared schema (nothing inferred) and then
    typed: ``true``/``false`` booleans, ``yyyy-MM-ddTHH:mm:ssZ`` times, whole-number
    sizes. Empty cells are null. Repeated lines stay repeated. Keys are decoded
    like a standard unquote (``+`` stays ``+``); exports that write a space as
    ``+`` are read with ``plus_is_space``. Encoded keys hold no line breaks, so large
    files are read in parts; with ``decode=False`` keys may hold them, and each file
    is read as a whole.
    """
    use_utc(spark)
    raw = spark.read.schema(VERSION_CSV).options(**LISTING_CSV_OPTIONS, multiLine=not decode).csv(path)
    key = F.col("key")
    if plus_is_space:
        key = F.replace(key, F.lit("+"), F.lit("%20"))
    key = percent_decode(key) if decode else key
    return raw.select("bucketname", key.alias("key"), "version", _bool("is_latest").alias("is_latest"),
                      _bool("is_delete_marker").alias("is_delete_marker"),
                      parse_utc_seconds("last_modified").alias("last_modified"),
                      F.col("size").try_cast("bigint").alias("size"), "storage_class")
