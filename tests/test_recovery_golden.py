"""Recovery decisions on a hand-derived log covering every rule and tie case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratalog.operators import recovery as R
from stratalog.schemas import LOG_COLUMNS, OBJECT_EVENTS

C, D = "Object Created", "Object Deleted"
DAY = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)
T = "2024-01-15T10:00:00Z"

# A made-up log, one case per rule and tie:
# (key, [(event, version, hour, sequencer)], expected action, expected version)
GOLDEN = [
    ("overwritten", [(C, "v1", 9, None), (C, "v2", 11, None)], "restore", "v1"),
    ("untouched", [(C, "v3", 9, None)], None, None),
    ("new", [(C, "v4", 11, None)], "delete", None),
    ("deleted_later", [(C, "v5", 9, None), (D, "m1", 11, None)], "restore", "v5"),
    ("recreated", [(C, "v6", 8, None), (D, "m2", 9, None), (C, "v7", 11, None)], "delete", None),
    ("transient", [(C, "v8", 11, None), (D, "m3", 12, None)], None, None),
    ("boundary", [(C, "v9", 10, None), (C, "v10", 11, None)], "restore", "v9"),
    ("tie_sequenced", [(C, "v11", 9, "FF"), (C, "v12", 9, "0100"), (C, "v13", 11, None)], "restore", "v12"),
    ("tie_wide", [(C, "v14", 9, "ff55aed6dcd90281e5"), (C, "v15", 9, "FF55AED6DCD90281E6"),
                  (C, "v16", 11, None)], "restore", "v15"),
    ("tie_unsequenced", [(C, "v17", 9, None), (C, "v18", 9, None), (C, "v19", 11, None)], "conflict", None),
    ("redelivered", [(C, "v20", 9, "0A"), (C, "v20", 9, "0A"), (C, "v21", 11, None)], "restore", "v20"),
    ("same_second", [(C, "v22", 9, "01"), (D, "m4", 9, "02"), (C, "v23", 11, None)], "delete", None),
    ("revived", [(C, "v24", 7, None), (D, "m5", 8, None), (C, "v25", 9, None), (C, "v26", 11, None)],
     "restore", "v25"),
    ("null_changed", [(C, "null", 9, None), (C, "v27", 11, None)], "restore", "null"),
    ("null_untouched", [(C, "null", 9, None)], None, None),
]


def _log(spark, cases=GOLDEN, bucket="b"):
    rows = []
    for key, events, _, _ in cases:
        for i, (name, version, hour, seq) in enumerate(events):
            t = DAY.replace(hour=hour)
            rows.append((bucket, key, version, name, t, seq, "10.0.0.1", t + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, OBJECT_EVENTS)


def test_golden_plan(spark):
    plan = {(r.key): (r.action, r.version) for r in R.recovery_plan(_log(spark), T).collect()}
    expected = {k: (a, v) for k, _, a, v in GOLDEN if a is not None}
    assert plan == expected


def test_skip_deletes_drops_only_deletes(spark):
    plan = {r.key: r.action for r in R.recovery_plan(_log(spark), T, skip_deletes=True).collect()}
    assert "delete" not in plan.values()
    assert plan["overwritten"] == "restore" and plan["tie_unsequenced"] == "conflict"


def test_scope_include_exclude(spark):
    log = _log(spark, bucket="keep").unionByName(_log(spark, bucket="drop"))
    assert {r.bucketname for r in R.recovery_plan(log, T, include=["keep", "drop"], exclude=["drop"]).collect()} == {"keep"}
    assert {r.bucketname for r in R.recovery_plan(log, T).collect()} == {"keep", "drop"}
    assert R.scope_buckets(log, [], []).count() == log.count()


def test_conflict_rows_and_versions(spark):
    conflicts = R.version_conflicts(_log(spark), T).collect()
    assert {(r.key, r.version) for r in conflicts} == {("tie_unsequenced", "v17"), ("tie_unsequenced", "v18")}


def test_resolve_collapses_redelivery_and_keeps_greatest_text(spark):
    rows = R.resolve_by_sequencer(_log(spark), T).filter(F.col("key") == "redelivered").collect()
    assert [(r.version, r.sequencer) for r in rows] == [("v20", "0A")]
    wide = R.resolve_by_sequencer(_log(spark), T).filter(F.col("key") == "tie_wide").collect()
    assert [(r.version, r.sequencer) for r in wide] == [("v15", "FF55AED6DCD90281E6")]


def test_null_version_does_not_hide_other_objects(spark):
    # One object's SQL-null current version must not empty the restore list of others.
    log = _log(spark).unionByName(spark.createDataFrame(
        [("b", "sqlnull", None, C, DAY.replace(hour=11), None, None, DAY)], OBJECT_EVENTS))
    keys = {r.key for r in R.restore_candidates(log, T).collect()}
    assert {"overwritten", "deleted_later", "null_changed"} <= keys


def test_point_after_last_event_gives_empty_plan(spark):
    assert R.recovery_plan(_log(spark), "2024-01-16T00:00:00Z").count() == 0


def test_shuffled_and_repeated_input_gives_same_plan(spark):
    log = _log(spark)
    base = sorted(R.recovery_plan(log, T).collect())
    noisy = log.unionByName(log).orderBy(F.rand(7)).repartition(5)
    assert sorted(R.recovery_plan(noisy, T).collect()) == base


def test_no_object_gets_two_actions(spark):
    plan = R.recovery_plan(_log(spark), T)
    assert plan.groupBy("bucketname", "key").count().filter("count > 1").count() == 0


def test_last_event_total_order(spark):
    rows = {r.key: r.version for r in R.last_event(_log(spark), T).collect()}
    assert rows["tie_sequenced"] == "v12" and rows["same_second"] == "m4"
    assert rows["tie_unsequenced"] == "v18"  # equal time and sequencer: greatest version text


def test_delete_reports(spark):
    log = _log(spark)
    assert {r.key for r in R.delete_candidates(log, T).collect()} == {"new", "recreated", "same_second"}
    history = {r.key for r in R.delete_candidates_by_history(log, T).collect()}
    assert history == {"new", "recreated", "transient", "revived", "same_second"}
    changes = {r.key: r.status for r in R.changes_since(log, T).collect()}
    new = "NEWLY_CREATED_SINCE_SNAPSHOT"
    assert changes == {"new": new, "recreated": new, "same_second": new,
                       "deleted_later": "DELETED_SINCE_SNAPSHOT"}


@pytest.mark.parametrize("bad", ["2024-01-15", "2024-01-15 10:00:00", "2024-13-01T00:00:00Z",
                                 "2024-01-15T10:00:00+00:00", "x' OR 1=1 --"])
def test_recovery_point_is_validated(bad):
    with pytest.raises(ValueError):
        R.recovery_point(bad)


def test_strict_mode_fails_before_writing(spark, tmp_path):
    import os
    from stratalog.plans import recovery as jobs
    tables = tmp_path / "tables"
    _log(spark).write.parquet(str(tables / "object_events.parquet"))
    out = tmp_path / "out"
    with pytest.raises(jobs.RecoveryConflictError):
        jobs.point_in_time_recovery(spark, str(tables), at=T, on_conflict="error", out_dir=str(out))
    assert not os.path.exists(out)
    plan = jobs.point_in_time_recovery(spark, str(tables), at=T, on_conflict="report", out_dir=str(out))
    assert plan.filter(F.col("action") == "conflict").count() == 1
    assert sorted(os.listdir(out)) == ["conflicts", "manifests"]


# Made-up ties: (log of one object, listed versions with their hour, plan for T after the repair)
TIES = {
    "pick latest listed": ([(C, "w2", 9, None), (C, "w3", 9, None), (C, "w4", 11, None)],
                           [("w3", 9), ("w4", 11)], ("restore", "w3")),
    "older version": ([(C, "v1", 7, None), (C, "v2", 9, None), (C, "v3", 9, None), (C, "v4", 11, None)],
                      [("v1", 7), ("v2", 9), ("v3", 9), ("v4", 11)], ("restore", "v3")),
    "none listed": ([(C, "x1", 9, None), (C, "x2", 9, None), (C, "x3", 11, None)], [("x3", 11)], ("conflict", None)),
}


def test_repair_keeps_an_event_in_every_tied_second(spark, tmp_path):
    from conftest import rows_of
    from stratalog.plans import versions as jobs
    from stratalog.schemas import OBJECT_VERSIONS, REPAIR_KEYS
    tables = tmp_path / "tables"
    log = _log(spark, GOLDEN + [(key, events, None, None) for key, (events, _, _) in TIES.items()])
    log.write.parquet(str(tables / "object_events.parquet"))
    listed = [("b", "tie_unsequenced", "v19", True, False, DAY.replace(hour=11, microsecond=5), 1, "S"),
              ("b", "tie_unsequenced", "v18", False, False, DAY.replace(hour=9), 1, "S"),
              # a sequenced tie in the repair list is no conflict and stays
              ("b", "tie_sequenced", "v12", False, False, DAY.replace(hour=9), 1, "S")]
    listed += [("b", key.replace(" ", "%20"), version, None, False, DAY.replace(hour=hour), 1, "S")
               for key, (_, versions, _) in TIES.items() for version, hour in versions]
    spark.createDataFrame(listed, OBJECT_VERSIONS).write.parquet(str(tables / "object_versions.parquet"))
    spark.createDataFrame([("b", "tie_sequenced")], REPAIR_KEYS).write.parquet(str(tables / "repair_keys.parquet"))
    repaired = jobs.repair_log_conflicts(spark, str(tables), at=T, source_ip="203.0.113.9")
    plan = {r.key: (r.action, r.version) for r in R.recovery_plan(repaired, T).collect()}
    assert plan["tie_unsequenced"] == ("restore", "v18")
    assert {key: plan[key] for key in TIES} == {key: expected for key, (_, _, expected) in TIES.items()}
    touched = F.col("key").isin("tie_unsequenced", *TIES)
    assert rows_of(repaired.filter(~touched).collect()) == rows_of(log.filter(~touched).collect())
    fixed = sorted((r.version, r.eventtime.hour, r.sourceipaddress)
                   for r in repaired.filter(F.col("key") == "tie_unsequenced").collect())
    assert fixed == [("v18", 9, "203.0.113.9"), ("v19", 11, "10.0.0.1")]


def test_copies_of_one_event_change_no_plan_and_are_all_kept(spark):
    # a third of this made-up log is one redelivered event
    copies = [("b", "copied", "vc", C, DAY.replace(hour=11), "0A", None, DAY)] * 50
    log = _log(spark).unionByName(spark.createDataFrame(copies, OBJECT_EVENTS))
    plan = {r.key: (r.action, r.version) for r in R.recovery_plan(log, T).collect()}
    assert plan == {k: (a, v) for k, _, a, v in GOLDEN if a is not None} | {"copied": ("delete", None)}
    assert R.current_state(log).filter("key = 'copied'").count() == 50


def test_prefix_scope_limits_the_plan(spark):
    full = {r.key: (r.action, r.version) for r in R.recovery_plan(_log(spark), T).collect()}
    part = {r.key: (r.action, r.version)
            for r in R.recovery_plan(_log(spark), T, prefixes=["tie_", "new"]).collect()}
    assert part == {k: v for k, v in full.items() if k.startswith(("tie_", "new"))}
