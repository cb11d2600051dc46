"""Notification events as JSON lines: the layout bucket notifications deliver.

Fields are camel-case text: ``eventTime`` (``yyyy-MM-ddTHH:mm:ssZ``),
``bucketName``, ``key``, ``version``, ``eventName``, ``sourceIPAddress`` and an
optional ``sequencer`` (absent when null).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stratalog.sources.tables import use_utc
from stratalog.functions import format_utc_seconds, parse_utc_seconds, version_text
from stratalog.schemas import EVENT_JSON, LOG_COLUMNS

_CORRUPT = "_corrupt_record"


class EventLogRead(NamedTuple):
    """Rows read from event files: the canonical log and the quarantined lines."""
    events: DataFrame
    quarantine: DataFrame


def read_event_log(spark: SparkSession, path: str, with_source_ip: bool = False) -> EventLogRead:
    """Read JSON-lines event files into the canonical log columns.

    The schema is declared (never inferred) and field names match exactly, so
    ``eventTime`` is not confused with ``eventtime``. A missing or null version
    becomes the text ``null``. Lines whose time does not parse (or that are not
    JSON at all) go to ``quarantine`` with their raw text and never to ``events``.
    """
    use_utc(spark)
    schema = StructType(EVENT_JSON.fields + [StructField(_CORRUPT, StringType(), True)])
    raw = (spark.read.schema(schema)
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", _CORRUPT)
           .json(path)
           .withColumn("_time", parse_utc_seconds("eventTime")))
    cols = [F.col("bucketName").alias("bucketname"), F.col("key"),
            version_text("version").alias("version"), F.col("eventName").alias("eventname"),
            F.col("_time").alias("eventtime"), F.col("sequencer")]
    if with_source_ip:
        cols.append(F.col("sourceIPAddress").alias("sourceipaddress"))
    events = raw.filter(F.col("_time").isNotNull() & F.col(_CORRUPT).isNull()).select(*cols)
    quarantine = raw.filter(F.col("_time").isNull() | F.col(_CORRUPT).isNotNull()).select(
        F.coalesce(F.col(_CORRUPT), F.to_json(F.struct(*[F.col(f.name) for f in EVENT_JSON.fields])))
        .alias("line"))
    return EventLogRead(events, quarantine)


def event_json_columns(events: DataFrame) -> DataFrame:
    """Project log rows onto the notification field names and text formats."""
    src_ip = F.col("sourceipaddress") if "sourceipaddress" in events.columns else F.lit(None).cast("string")
    return events.select(
        format_utc_seconds("eventtime").alias("eventTime"),
        F.col("bucketname").alias("bucketName"), F.col("key"), F.col("version"),
        F.col("eventname").alias("eventName"), src_ip.alias("sourceIPAddress"),
        *([F.col("sequencer")] if "sequencer" in events.columns else []))


def write_event_log(events: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write log rows as JSON lines that :func:`read_event_log` reads back unchanged.

    Null fields are left out of each line, which is how an absent sequencer is
    delivered. Times are whole UTC seconds.
    """
    use_utc(events.sparkSession)
    (event_json_columns(events).write.mode(mode)
     .option("ignoreNullFields", "true").json(path))


__all__ = ["EventLogRead", "LOG_COLUMNS", "event_json_columns", "read_event_log", "write_event_log"]
