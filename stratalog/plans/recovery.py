"""Recovery jobs over the ``object_events`` log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.operators import history as H
from stratalog.operators import recovery as R
from stratalog.operators import versions as V
from stratalog.session import new_output_dir
from stratalog.sources import manifests as M
from stratalog.sources.tables import read_table, work_table

# Recovery point used when a job is run without one.
DEFAULT_POINT = "2026-03-20T00:00:00Z"


class RecoveryConflictError(RuntimeError):
    """Raised in strict mode when some object's state at T is ambiguous."""


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "object_events")


def scope_buckets(spark: SparkSession, tables_dir: str, include=(), exclude=()) -> DataFrame:
    """The change log restricted to chosen buckets, every column and row kept."""
    return R.scope_buckets(_log(spark, tables_dir), include, exclude)


def _kept(df: DataFrame) -> DataFrame:
    """An intermediate table of the recovery operators, written to the shared folder."""
    return work_table(df, "recovery-work")


def state_as_of(spark: SparkSession, tables_dir: str, at: str = DEFAULT_POINT) -> DataFrame:
    """Per object, every event at its latest eventtime not after ``at``."""
    return R.state_as_of(_log(spark, tables_dir), at)


def current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object, every event at its latest eventtime."""
    return R.current_state(_log(spark, tables_dir))


def last_event(spark: SparkSession, tables_dir: str, at: str | None = DEFAULT_POINT) -> DataFrame:
    """Exactly one event per object, at or before ``at`` (or overall when None)."""
    return R.last_event(_log(spark, tables_dir), at)


def restore_candidates(spark: SparkSession, tables_dir: str, at: str = DEFAULT_POINT) -> DataFrame:
    """Versions live at ``at`` that are no longer current, before sequencer resolution."""
    return R.restore_candidates(_log(spark, tables_dir), at, _kept)


def resolve_by_sequencer(spark: SparkSession, tables_dir: str, at: str = DEFAULT_POINT) -> DataFrame:
    """State at ``at`` reduced to the highest sequencer, redeliveries collapsed."""
    return R.resolve_by_sequencer(_log(spark, tables_dir), at, _kept)


def version_conflicts(spark: SparkSession, tables_dir: str, at: str = DEFAULT_POINT) -> DataFrame:
    """Objects whose state at ``at`` stays ambiguous after sequencer resolution."""
    return R.version_conflicts(_log(spark, tables_dir), at, _kept)


def delete_candidates(spark: SparkSession, tables_dir: str, at: str = DEFAULT_POINT) -> DataFrame:
    """Objects created after ``at`` that were absent or deleted at ``at``."""
    return R.delete_candidates(_log(spark, tables_dir), at)


def delete_candidates_by_history(spark: SparkSession, tables_dir: str, at: str = DEFAULT_POINT) -> DataFrame:
    """The broader, history-based delete report (never an input to recovery)."""
    return R.delete_candidates_by_history(_log(spark, tables_dir), at)


def changes_since(spark: SparkSession, tables_dir: str, at: str = DEFAULT_POINT) -> DataFrame:
    """Per object, deleted or newly created since ``at``."""
    return R.changes_since(_log(spark, tables_dir), at)


def point_in_time_recovery(spark: SparkSession, tables_dir: str, at: str = DEFAULT_POINT,
                           include=(), exclude=(), skip_deletes: bool = False,
                           on_conflict: str = "report", out_dir: str | None = None,
                           prefixes=()) -> DataFrame:
    """Decide per object what to restore or delete to return the buckets to ``at``.

    Steps: validate ``at``; restrict buckets at the scan; write each object's last rows,
    then both states, then the plan as work tables in the shared folder (so a lost
    executor recomputes from those tables rather than from the log); in ``error`` mode
    fail before anything is written to ``out_dir`` if an object is ambiguous; then write
    per-bucket restore and delete manifests and
    a conflict report with header. Returns the plan ``bucketname, key, action,
    version`` read from its work table.
    """
    log = R.scope_buckets(_log(spark, tables_dir), include, exclude, prefixes)
    return _recover(log, at, skip_deletes, on_conflict, (out_dir or new_output_dir(spark, "recovery")).rstrip("/"))


def _recover(log: DataFrame, at: str, skip_deletes: bool, on_conflict: str, out: str) -> DataFrame:
    """Plan the recovery of the objects in ``log`` and write manifests and the conflict report to ``out``."""
    R.recovery_point(at)
    if on_conflict not in ("report", "error"):
        raise ValueError("on_conflict is 'report' or 'error'")
    states = _kept(R.recovery_states(log, at, keep=_kept))
    plan = _kept(R.plan_from_states(states, skip_deletes))
    if on_conflict == "error" and not plan.filter(F.col("action") == "conflict").isEmpty():
        raise RecoveryConflictError(f"objects with ambiguous state at {at}; see on_conflict='report'")

    M.write_manifests(plan, f"{out}/manifests", "restore")
    if not skip_deletes:
        M.write_manifests(plan, f"{out}/manifests", "delete")
    M.write_conflict_report(R.conflicts_from_states(states), f"{out}/conflicts")
    return plan


def recovery_plan_by_prefix(spark: SparkSession, tables_dir: str, at: str = DEFAULT_POINT,
                            scopes: Sequence[tuple[str, str]] | None = None, out_dir: str | None = None) -> DataFrame:
    """Recover only parts of buckets: the plan for keys under given ``(bucket, prefix)`` pairs.

    Each object gets the action it has in a full recovery, whatever else is in scope, and the
    longest prefix it falls under. Without ``scopes`` the whole log is planned by first folder,
    for a review of what a full recovery would do where. Manifests and the conflict report are
    written as by :func:`point_in_time_recovery`.
    """
    log = R.scope_prefixes(_log(spark, tables_dir), scopes)
    plan = _recover(log, at, False, "report", (out_dir or new_output_dir(spark, "recovery")).rstrip("/"))
    return R.scope_prefixes(plan, scopes).select("bucketname", "prefix", "key", "action", "version")


def undo_source_changes(spark: SparkSession, tables_dir: str, since: str = "2026-03-15T00:00:00Z",
                        sources: Sequence[str] = (), source_prefix: str | None = "10.20.30.",
                        out_dir: str | None = None) -> DataFrame:
    """Undo what a compromised client changed since a time, and keep everyone else's changes.

    The client is known by its source addresses: those in ``sources`` and those that start with
    ``source_prefix``. Writes restore and delete manifests like a recovery; versions that the
    client overwrote for good are in the plan as ``lost``. Returns ``bucketname, key, action,
    version``.
    """
    out = (out_dir or new_output_dir(spark, "undo")).rstrip("/")
    plan = _kept(H.undo_source_changes(_log(spark, tables_dir), since, sources, source_prefix))
    for action in ("restore", "delete"):
        M.write_manifests(plan, f"{out}/manifests", action)
    return plan


def recovery_impact_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a recovery to each full hour of the log would restore, delete or leave in conflict."""
    return H.recovery_impact_timeline(_log(spark, tables_dir))


def write_manifests(spark: SparkSession, tables_dir: str, at: str = DEFAULT_POINT,
                        out_dir: str | None = None) -> DataFrame:
    """Run recovery in report mode and return what reading its manifests back yields."""
    out = (out_dir or new_output_dir(spark, "manifests")).rstrip("/")
    point_in_time_recovery(spark, tables_dir, at, on_conflict="report", out_dir=out)
    return (M.read_manifests(spark, f"{out}/manifests", "restore")
            .unionByName(M.read_manifests(spark, f"{out}/manifests", "delete")))


def write_conflict_report(spark: SparkSession, tables_dir: str, at: str = DEFAULT_POINT,
                              out_dir: str | None = None) -> DataFrame:
    """Write the conflicts at ``at`` as CSV with header and return them read back."""
    out = (out_dir or new_output_dir(spark, "conflicts")).rstrip("/")
    conflicts = R.version_conflicts(_log(spark, tables_dir), at, _kept)
    M.write_conflict_report(conflicts, f"{out}/conflicts")
    return M.read_conflict_report(spark, f"{out}/conflicts")


def recovery_action_summary(spark: SparkSession, tables_dir: str, at: str = DEFAULT_POINT) -> DataFrame:
    """Planned restores, deletes and conflicts per bucket at ``at`` (report mode, deletes kept)."""
    return R.recovery_action_summary(R.recovery_plan(_log(spark, tables_dir), at, keep=_kept))


def unrestorable_versions(spark: SparkSession, tables_dir: str, at: str = DEFAULT_POINT) -> DataFrame:
    """Planned restores whose version the version listing no longer holds.

    A restore copies a version back; if the listing does not have it (expired,
    deleted, or never listed), the copy would fail, so these objects need another
    source before the manifests run. Listing keys are decoded before matching.
    """
    restores = R.recovery_plan(_log(spark, tables_dir), at, keep=_kept).filter(F.col("action") == "restore")
    listed = V.decode_keys(read_table(spark, tables_dir, "object_versions")).select(*R.OBJECT, "version").distinct()
    return restores.join(listed, R.OBJECT + ["version"], "left_anti").select("bucketname", "key", "version")
