"""Recovery manifests and conflict reports as CSV.

Manifests are headerless, one folder per action and bucket, several files per
bucket allowed: ``bucket,key,version`` to restore and ``bucket,key`` to delete.
Quoting follows the standard CSV dialect (a field holding a comma, quote or line
break is double-quoted and quotes are doubled), and no whitespace is trimmed, so
keys read back byte for byte with any standard CSV reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Reading: a quoted empty field is the empty string and only an unquoted empty
# field is null, which the default reader options would not tell apart.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}
MANIFEST_COLUMNS = {"restore": ["bucketname", "key", "version"], "delete": ["bucketname", "key"]}
PARTITION = "manifest_bucket"


def write_manifests(plan: DataFrame, path: str, action: str, max_records_per_file: int = 1_000_000,
                    mode: str = "errorifexists") -> str:
    """Write the plan rows of one action as per-bucket manifests under ``path/action``.

    The folder column is a copy of the bucket, so the rows keep their own bucket
    field. Rows are rebalanced by bucket: adaptive execution merges small buckets
    into one task and splits a huge bucket over several, so each bucket folder
    gets a few well-sized files and no task straggles.
    """
    if "bucketname" not in plan.columns:
        raise ValueError("the plan has no bucketname column; manifests need one")
    if action not in MANIFEST_COLUMNS:
        raise ValueError(f"unknown manifest action {action!r}")
    rows = (plan.filter(F.col("action") == action)
            .select(F.col("bucketname").alias(PARTITION), *MANIFEST_COLUMNS[action])
            .hint("rebalance", PARTITION))
    target = f"{path.rstrip('/')}/{action}"
    (rows.write.mode(mode).partitionBy(PARTITION).options(**CSV_OPTIONS)
     .option("header", "false").option("maxRecordsPerFile", max_records_per_file).csv(target))
    return target


def read_manifests(spark: SparkSession, path: str, action: str) -> DataFrame:
    """Read manifests written by :func:`write_manifests` back into rows."""
    cols = MANIFEST_COLUMNS[action]
    schema = StructType([StructField(c, StringType(), True) for c in cols]
                        + [StructField(PARTITION, StringType(), True)])
    df = (spark.read.schema(schema).options(**READ_OPTIONS).option("header", "false")
          .option("mode", "FAILFAST")
          .csv(f"{path.rstrip('/')}/{action}"))
    version = F.col("version") if "version" in cols else F.lit(None).cast("string")
    return df.select(PARTITION, F.lit(action).alias("action"), "bucketname", "key", version.alias("version"))


def write_conflict_report(conflicts: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write conflicting rows as CSV with the header ``bucketname,key,version,sequencer``.

    The header lets the conflict repair job read the file by column name.
    """
    rows = conflicts.select("bucketname", "key", "version", "sequencer").distinct()
    rows.write.mode(mode).options(**CSV_OPTIONS).option("header", "true").csv(path)
    return path


def read_conflict_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a conflict report back, using its header for the column names."""
    schema = StructType([StructField(c, StringType(), True)
                         for c in ["bucketname", "key", "version", "sequencer"]])
    return (spark.read.schema(schema).options(**READ_OPTIONS).option("header", "true")
            .option("enforceSchema", "false").csv(path))
