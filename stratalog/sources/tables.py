"""Load the exported Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratalog.schemas import TABLES
from stratalog.session import new_output_dir


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Log and listing times are UTC: days, hours and ``...Z`` texts are all meant in
    UTC, and Spark computes them in the session time zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Known tables are read with their declared schema, so a file whose types drift
    fails loudly instead of being silently re-inferred. Every job starts here, so
    this is also where the session is pinned to UTC (see :func:`use_utc`).
    """
    use_utc(spark)
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    What follows starts from the written table: a lost executor costs the reading of a
    few files, not the work before them, and a join knows the table's real size.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rebalance(df: DataFrame, *cols: str) -> DataFrame:
    """Group rows by the output partition columns before a partitioned write.

    Adaptive execution sizes the tasks: partitions too small are merged and a
    skewed one (a hot bucket) is split across several tasks, so each folder gets
    a few well-sized files instead of one file per task or one straggler.
    """
    return df.hint("rebalance", *cols)
