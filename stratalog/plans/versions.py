"""Version-listing jobs: key lists for repair, backfill, undelete, dump lookup."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.operators import recovery as R
from stratalog.operators import versions as V
from stratalog.plans.recovery import DEFAULT_POINT
from stratalog.schemas import OBJECT_EVENTS
from stratalog.session import new_output_dir
from stratalog.sources import eventlog as E
from stratalog.sources import manifests as M
from stratalog.sources.tables import read_table, rebalance, work_table


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "object_versions")


def _requested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.distinct_object_keys(read_table(spark, tables_dir, "repair_keys"))


def distinct_object_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded, cleaned, distinct objects of the repair key list."""
    return _requested(spark, tables_dir)


def latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version or delete marker of every listed object."""
    return V.latest_version(_versions(spark, tables_dir))


def backfill_events(spark: SparkSession, tables_dir: str, source_ip: str | None = None) -> DataFrame:
    """One synthetic event per object of the repair key list."""
    return V.backfill_events(_requested(spark, tables_dir), _versions(spark, tables_dir), source_ip)


def conflict_backfill(spark: SparkSession, tables_dir: str, source_ip: str | None = None,
                      out_dir: str | None = None, conflict_report: str | None = None) -> DataFrame:
    """Whole repair job: backfill events for a key list, written as JSON lines.

    The key list is the exported ``repair_keys`` table (percent-encoded keys), or,
    when ``conflict_report`` names a report written by the recovery job, the
    objects of that report (keys as found, not decoded again). Keys without any
    listing row are written to ``missing_keys`` as a report. The events are
    written in the notification layout (no sequencer) and returned as read back
    by :func:`read_event_log`, so the log loader accepts them as is.
    """
    out = (out_dir or new_output_dir(spark, "conflict-backfill")).rstrip("/")
    if conflict_report is None:
        requested = _requested(spark, tables_dir)
    else:
        requested = (M.read_conflict_report(spark, conflict_report).select(*R.OBJECT)
                     .filter((F.col("bucketname") != "") & (F.col("key") != "")).distinct())
    versions = _versions(spark, tables_dir)
    E.write_event_log(V.backfill_events(requested, versions, source_ip), f"{out}/events")
    V.keys_without_versions(requested, versions).write.option("header", "true").csv(f"{out}/missing_keys")
    events = E.read_event_log(spark, f"{out}/events", with_source_ip=True).events
    return events.select("bucketname", "key", "version", "eventname", "eventtime", "sourceipaddress")


def repair_log_conflicts(spark: SparkSession, tables_dir: str, at: str = DEFAULT_POINT,
                         source_ip: str | None = None) -> DataFrame:
    """The log with unsequenced ties of conflicting objects replaced by backfilled events.

    Objects to repair are those whose state at ``at`` is ambiguous, plus the objects of
    the exported repair key list. Where rows without a sequencer tie in one second, they
    give way to one event in the same second, built from the latest of their versions
    that the listing still holds (see :func:`stratalog.operators.versions.settle_ties`).
    So recovery still sees that the object was there. If the listing holds none of them,
    the tie stands and recovery goes on reporting it. Every other row passes through
    unchanged; added events carry no sequencer and no arrival time.
    """
    log = read_table(spark, tables_dir, "object_events")
    keep = lambda df: work_table(df, "repair")
    conflicted = R.version_conflicts(log, at, keep).select(*R.OBJECT)
    targets = keep(conflicted.unionByName(_requested(spark, tables_dir)).distinct())
    ties = keep(R.unsequenced_ties(log.join(targets, R.OBJECT, "left_semi")))
    seeds = keep(V.settle_ties(ties, _versions(spark, tables_dir), source_ip))

    second = R.OBJECT + ["eventtime"]
    settled = ties.join(seeds, second, "left_semi").withColumnRenamed("version", "_v")
    kept = (log.withColumn("_v", F.coalesce("version", F.lit("null")))
            .join(settled, second + ["_v", "eventname"], "left_anti").drop("_v"))
    added = seeds.select(*[F.col(f.name) if f.name in seeds.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in OBJECT_EVENTS.fields])
    return kept.select(*OBJECT_EVENTS.fieldNames()).unionByName(added)


def undelete_plan(spark: SparkSession, tables_dir: str, latest_only: bool = False) -> DataFrame:
    """Delete markers to remove in buckets with versioning enabled."""
    return V.undelete_plan(_versions(spark, tables_dir), read_table(spark, tables_dir, "buckets"), latest_only)


def undelete_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markers and distinct objects per bucket in the undelete plan."""
    return V.undelete_summary(undelete_plan(spark, tables_dir))


def restore_deleted_objects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole undelete job: write the marker list per bucket and a per-bucket summary.

    Nothing live is changed: the marker list is what a removal tool would consume.
    Returns the marker list read back.
    """
    out = (out_dir or new_output_dir(spark, "undelete")).rstrip("/")
    plan = undelete_plan(spark, tables_dir)
    (rebalance(plan.withColumn("plan_bucket", F.col("bucketname")), "plan_bucket")
     .write.partitionBy("plan_bucket").parquet(f"{out}/markers"))
    markers = spark.read.parquet(f"{out}/markers").drop("plan_bucket")
    V.undelete_summary(markers).write.parquet(f"{out}/summary")
    return markers


# Databases and hosts whose dumps are looked up by default, as (name, host).
DEFAULT_DUMP_CONTROL = (("quartz", "users"), ("report", "final"), ("obj-1", "2026.01"))


def match_backup_keys(spark: SparkSession, tables_dir: str, dbs=DEFAULT_DUMP_CONTROL) -> DataFrame:
    """Listing objects that are dumps of the databases in ``dbs`` (name, host) rows."""
    # An Arrow table this small stays with the plan, so no task has to build the list.
    control = spark.createDataFrame(pa.table({
        "db_name": pa.array([n for n, _ in dbs], pa.string()), "db_host": pa.array([h for _, h in dbs], pa.string()),
        "position": pa.array(range(len(dbs)), pa.int64())}))
    return V.match_backup_keys(_versions(spark, tables_dir), control)


def database_restore_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest dump of each database to restore, and which databases have none."""
    hosts = read_table(spark, tables_dir, "database_hosts").withColumnRenamed("line_no", "position")
    return V.database_restore_plan(read_table(spark, tables_dir, "database_dumps"), hosts)


def log_listing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose current version differs between the change log and the listing, to check before a recovery."""
    return V.log_listing_reconciliation(read_table(spark, tables_dir, "object_events"), _versions(spark, tables_dir))


def write_event_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the whole log as notification JSON lines and read it back."""
    out = (out_dir or new_output_dir(spark, "event-json")).rstrip("/")
    E.write_event_log(read_table(spark, tables_dir, "object_events"), f"{out}/events")
    return E.read_event_log(spark, f"{out}/events", with_source_ip=True).events



def noncurrent_version_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Noncurrent versions and bytes per bucket and storage class."""
    return V.noncurrent_version_storage(_versions(spark, tables_dir))


def expired_delete_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose listing holds only delete markers."""
    return V.expired_delete_markers(_versions(spark, tables_dir))


def object_size_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live objects and bytes per bucket and day, from the listing and the change log."""
    return V.object_size_history(_versions(spark, tables_dir), read_table(spark, tables_dir, "object_events"))
