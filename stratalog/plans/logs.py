"""Change-log hygiene, monitoring and state jobs over ``object_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.operators import history as H
from stratalog.operators import logs as L
from stratalog.operators import versions as V
from stratalog.operators.recovery import last_event, needed_after, recovery_point
from stratalog.plans.recovery import DEFAULT_POINT
from stratalog.schemas import OBJECT_EVENTS
from stratalog.session import new_output_dir
from stratalog.streaming import eventlog as S
from stratalog.sources.tables import read_table, rebalance, work_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "object_events")


def dedupe_event_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse redeliveries and write the deduplicated log, partitioned by bucket.

    Returns the written table read back.
    """
    out = (out_dir or new_output_dir(spark, "dedupe")).rstrip("/")
    rebalance(L.dedupe_event_log(_log(spark, tables_dir)), "bucketname").write.partitionBy("bucketname") \
        .parquet(f"{out}/log")
    # The declared schema keeps bucket names text, even where all of them look like numbers.
    back = spark.read.schema(OBJECT_EVENTS).parquet(f"{out}/log")
    return back.select("bucketname", "key", "version", "eventname", "eventtime", "sequencer",
                       "sourceipaddress", "ingested_at")


def validate_event_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag every row with its first problem; write valid rows and quarantined rows apart.

    The tag is a per-row expression, so each table is written straight from a
    scan of the log (no shuffle, and the log is written once in total). Returns
    every tagged row, read back from the two tables.
    """
    out = (out_dir or new_output_dir(spark, "validate")).rstrip("/")
    tagged = L.validate_event_log(_log(spark, tables_dir))
    tagged.filter(F.col("reason").isNull()).drop("reason").write.parquet(f"{out}/valid")
    tagged.filter(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    valid = spark.read.parquet(f"{out}/valid").withColumn("reason", F.lit(None).cast("string"))
    return valid.unionByName(spark.read.parquet(f"{out}/quarantine"))


def late_event_report(spark: SparkSession, tables_dir: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Events first delivered more than ``max_delay_seconds`` after they happened."""
    return L.late_event_report(_log(spark, tables_dir), max_delay_seconds)


def hot_objects_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` objects with the most distinct events."""
    return L.hot_objects_top_k(_log(spark, tables_dir), k)


def approx_distinct_keys_per_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per bucket."""
    return L.approx_distinct_keys_per_bucket(_log(spark, tables_dir))


def event_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ingestion-delay percentiles per bucket."""
    return L.event_lag_quantiles(_log(spark, tables_dir))


def object_churn_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily creates, deletes, other changes and objects touched per bucket."""
    return L.object_churn_daily(_log(spark, tables_dir))


def upsert_object_state(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_POINT,
                        state_dir: str | None = None) -> DataFrame:
    """Build the object-state table from rows that arrived before ``cutoff``, then
    merge the rows that arrived from ``cutoff`` on into it.

    The table has the merge-on-read layout of the streaming state job: the first
    load is its base snapshot and the merge adds one delta holding the batch's
    last event per object, so a merge costs in proportion to the batch. Merging
    the same batch again rewrites the same delta. Returns the merged state.
    """
    c = F.lit(recovery_point(cutoff))
    log = _log(spark, tables_dir)
    state_path = (state_dir or new_output_dir(spark, "object-state")).rstrip("/")
    last_event(log.filter(F.col("ingested_at") < c)).write.mode("overwrite").parquet(f"{state_path}/base/v=0")
    S.upsert_object_state(log.filter(F.col("ingested_at") >= c), state_path, batch_id=1, compact_every=0)
    return S.read_object_state(spark, state_path)


def log_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed objects the change log never mentions."""
    return V.log_coverage_gaps(read_table(spark, tables_dir, "object_versions"), _log(spark, tables_dir))


def seed_log_from_listing(spark: SparkSession, tables_dir: str, append_to: str | None = None) -> DataFrame:
    """Seed events for objects older than the log, appended to a log table.

    ``append_to`` is the log table (Parquet) to append to; by default the seeds
    go to a new table in the session's output folder. Returns the seed events.
    """
    seeds = V.seed_log_from_listing(read_table(spark, tables_dir, "object_versions"), _log(spark, tables_dir))
    target = append_to or new_output_dir(spark, "seed-events")
    # The seeds are computed once; what is returned is read from a table of their own.
    seeds = work_table(seeds, "seed-work")
    seeds.write.mode("append").parquet(target)
    return seeds


def missed_event_backfill(spark: SparkSession, tables_dir: str, append_to: str | None = None) -> DataFrame:
    """Events for every listed version or delete marker that the log missed, appended to a log table.

    Recovery takes an object without an event at the recovery point for a new one and would
    delete it; with these events it knows better. ``append_to`` is the log table (Parquet) to
    append to; by default the events go to a new table in the session's output folder.
    """
    events = work_table(V.missed_events(read_table(spark, tables_dir, "object_versions"), _log(spark, tables_dir)), "missed-events")
    rows = events.select(*[F.col(f.name) if f.name in events.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in OBJECT_EVENTS.fields])
    rows.write.mode("append").parquet(append_to or new_output_dir(spark, "backfilled-log"))
    return events


def trim_event_log(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_POINT, out_dir: str | None = None) -> DataFrame:
    """Write the log without the rows that no recovery to ``cutoff`` or later needs, by bucket; return it read back."""
    out = (out_dir or new_output_dir(spark, "trimmed")).rstrip("/")
    rebalance(needed_after(_log(spark, tables_dir), cutoff), "bucketname").write.partitionBy("bucketname").parquet(f"{out}/log")
    return spark.read.schema(OBJECT_EVENTS).parquet(f"{out}/log").select(*OBJECT_EVENTS.fieldNames())


def object_version_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a table of when each version was its object's current one, and return it.

    The state of all objects at any time is then one filter: ``valid_from <= t`` and
    ``valid_to`` null or after ``t``. The table is partitioned by bucket.
    """
    out = (out_dir or new_output_dir(spark, "history")).rstrip("/")
    history = H.object_version_history(_log(spark, tables_dir))
    rebalance(history, "bucketname").write.partitionBy("bucketname").parquet(f"{out}/history")
    return spark.read.schema(history.schema).parquet(f"{out}/history").select(*history.columns)


def deletion_bursts(spark: SparkSession, tables_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Runs of deletions by one source address, to date an incident and choose the time to recover to."""
    return H.deletion_bursts(_log(spark, tables_dir), gap_seconds)
