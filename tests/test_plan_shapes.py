"""Physical plans stay on the JVM, never pair rows blindly, and prune the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from stratalog.operators import recovery as R
from stratalog.plans import audits, items, logs, recovery, versions
from stratalog.sources.tables import read_table, work_table

LAZY_JOBS = {
    "state_as_of": recovery.state_as_of, "current_state": recovery.current_state,
    "last_event": recovery.last_event, "restore_candidates": recovery.restore_candidates,
    "resolve_by_sequencer": recovery.resolve_by_sequencer, "version_conflicts": recovery.version_conflicts,
    "delete_candidates": recovery.delete_candidates, "changes_since": recovery.changes_since,
    "delete_candidates_by_history": recovery.delete_candidates_by_history,
    "recovery_action_summary": recovery.recovery_action_summary,
    "late_event_report": logs.late_event_report, "hot_objects_top_k": logs.hot_objects_top_k,
    "approx_distinct_keys_per_bucket": logs.approx_distinct_keys_per_bucket,
    "event_lag_quantiles": logs.event_lag_quantiles, "object_churn_daily": logs.object_churn_daily,
    "log_coverage_gaps": logs.log_coverage_gaps, "latest_version": versions.latest_version,
    "backfill_events": versions.backfill_events, "undelete_plan": versions.undelete_plan,
    "undelete_summary": versions.undelete_summary, "match_backup_keys": versions.match_backup_keys,
    "repair_log_conflicts": versions.repair_log_conflicts, "item_copy_diff": items.item_copy_diff,
    "snapshot_lineage": audits.snapshot_lineage, "unused_volumes": audits.unused_volumes,
    "volume_migration_plan": audits.volume_migration_plan, "exposure_findings": audits.exposure_findings,
    "pick_recovery_points": audits.pick_recovery_points, "revocation_plan": audits.revocation_plan,
    "resolve_memberships": audits.resolve_memberships, "latest_snapshot_indices": audits.latest_snapshot_indices,
    "flatten_dns_records": audits.flatten_dns_records, "select_resources_by_tags": audits.select_resources_by_tags,
}
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_plan_is_native_and_never_pairs_blindly(spark, data_root, name):
    plan = _plan(LAZY_JOBS[name](spark, f"{data_root}/sf0.001"))
    assert not any(op in plan for op in PYTHON_OPERATORS)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    # every window is partitioned, except the final numbering of a top-k result
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip() or name == "hot_objects_top_k", spec


def test_recovery_scan_is_pruned_and_bucket_filter_pushed(spark, data_root):
    log = read_table(spark, f"{data_root}/sf0.001", "object_events")
    plan = _plan(R.recovery_plan(log, "2026-03-20T00:00:00Z", include=["a", "b"], exclude=["b"],
                                 prefixes=["users/"]))
    scans = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert scans and all("ingested_at" not in s and "sourceipaddress" not in s for s in scans)
    assert re.search(r"PushedFilters: \[.*In\(bucketname", plan)
    assert "Not(EqualTo(bucketname,b))" in plan
    assert "StringStartsWith(key,users/)" in plan
    # with its work tables written, recovery reads the log once for the last rows and once for ties
    plans = []

    def keep(df):
        plans.append(_plan(df))
        return work_table(df, "plan-shape")

    plans.append(_plan(R.recovery_plan(log, "2026-03-20T00:00:00Z", keep=keep)))
    assert sum(len(re.findall(r"^Location: .*object_events", plan, re.M)) for plan in plans) == 2
