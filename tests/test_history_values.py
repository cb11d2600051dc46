"""Expected rows, worked out by hand, of the history, undo, log repair and restore jobs."""

from __future__ import annotations

import datetime as dt
import json

from conftest import rows_of

from stratalog.operators import config_audits as GA
from stratalog.operators import cdn_audits as CA
from stratalog.operators import history as H
from stratalog.operators import recovery as R
from stratalog.operators import versions as V
from stratalog.schemas import OBJECT_EVENTS, OBJECT_VERSIONS, TABLES

C, D = "Object Created", "Object Deleted"
BAD, GOOD = "10.20.30.4", "192.0.2.1"


def _t(hour: int, minute: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=dt.timezone.utc)


def _log(spark, *events):
    """A made-up log: (key, event, version, time[, address[, sequencer]])."""
    full = [(*e, *[GOOD, None][len(e) - 4:]) for e in events]
    return spark.createDataFrame([("b", k, v, n, t, s, a, t) for k, n, v, t, a, s in full], OBJECT_EVENTS)


def _plain(time: dt.datetime) -> dt.datetime:
    return time.replace(tzinfo=None)


def test_history_follows_versions_across_days(spark):
    log = _log(spark, ("a", C, "v1", _t(1)), ("a", C, "v1", _t(1)), ("a", C, "v2", _t(2, day=3)), ("a", "Object Tags Added", "v2", _t(3, day=3)),
               ("a", D, "m", _t(4, day=3)), ("a", C, None, _t(5, day=9)), ("tie", C, "x", _t(1), GOOD, "0A"), ("tie", D, "y", _t(1), GOOD, "9"))
    assert rows_of(H.object_version_history(log).collect()) == rows_of([
        ("b", "a", "v1", _t(1), _t(2, day=3), "overwrite"), ("b", "a", "v2", _t(2, day=3), _t(4, day=3), "delete"),
        ("b", "a", "null", _t(5, day=9), None, None), ("b", "tie", "x", _t(1), None, None)])


def test_bursts_cross_midnight_and_end_after_the_gap(spark):
    log = _log(spark, ("a", D, "1", _t(23, 30)), ("a", D, "1", _t(23, 30)), ("b", D, "2", _t(0, 30, day=2)), ("a", D, "3", _t(1, 30, day=2)),
               ("c", D, "4", _t(2, 31, day=2)), ("d", D, "5", _t(23, 30), None), ("e", C, "6", _t(23, 40)))
    assert rows_of(H.deletion_bursts(log).collect()) == rows_of([
        (GOOD, _t(23, 30), _t(1, 30, day=2), 3, 2, 1), (GOOD, _t(2, 31, day=2), _t(2, 31, day=2), 1, 1, 1),
        (None, _t(23, 30), _t(23, 30), 1, 1, 1)])


def test_undo_keeps_other_clients_changes(spark):
    log = _log(spark, ("overwritten", C, "v1", _t(1)), ("overwritten", C, "v2", _t(5), BAD),
               ("planted", C, "v1", _t(5), BAD), ("planted and gone", C, "v1", _t(5), BAD), ("planted and gone", D, "m", _t(6), BAD),
               ("unversioned", C, None, _t(1)), ("unversioned", C, "null", _t(5), BAD),
               ("before", C, "v1", _t(1)), ("before", C, "v2", _t(2), BAD), ("", C, "v1", _t(5), BAD),
               ("changed since", C, "v1", _t(5), BAD), ("changed since", C, "v2", _t(6)),
               ("revived", D, "m", _t(1)), ("revived", C, "v2", _t(5), BAD), ("unknown", C, "v1", _t(5), None))
    got = H.undo_source_changes(log, "2024-01-01T03:00:00Z", source_prefix="10.20.30.")
    expected = [("b", "overwritten", "restore", "v1"), ("b", "planted", "delete", None), ("b", "unversioned", "lost", None),
                ("b", "revived", "delete", None)]
    assert rows_of(got.collect()) == rows_of(expected)
    assert rows_of(H.undo_source_changes(log.union(log), "2024-01-01T03:00:00Z", [BAD]).collect()) == rows_of(expected)


def test_timeline_counts_what_a_recovery_to_each_hour_does(spark):
    log = _log(spark, ("a", C, "v1", _t(1, 30)), ("a", C, "v2", _t(3)), ("a", C, "v3", _t(5, 10)), ("b", C, "w1", _t(2)),
               ("b", C, "w2", _t(2)), ("b", D, "m", _t(4, 59)), ("", C, "x", _t(0, 30)), ("late", C, "y", _t(5)), ("once", C, "z", _t(0, 30)))
    got = H.recovery_impact_timeline(log).collect()
    assert [_plain(r[0]).hour for r in sorted(got)] == [1, 2, 3, 4, 5]
    for row in got:
        plan = [r.action for r in R.recovery_plan(log, row.recovery_time.replace(tzinfo=dt.timezone.utc)).collect()]
        assert tuple(row[1:]) == tuple(map(plan.count, ("restore", "delete", "conflict"))), row
    assert H.recovery_impact_timeline(log.limit(0)).count() == 0


def test_a_trimmed_log_gives_the_same_plans(spark):
    log = _log(spark, ("a", C, "v0", _t(1)), ("a", C, "v1", _t(2)), ("a", C, "v1", _t(2)), ("a", C, "v2", _t(6)),
               ("b", D, "m", _t(1)), ("c", C, "w", _t(3)), ("c", C, "x", _t(4)), ("c", C, "y", _t(7)))
    cutoff = "2024-01-01T03:00:00Z"
    kept = R.needed_after(log, cutoff)
    assert kept.count() == log.count() - 1
    assert rows_of(R.needed_after(kept, cutoff).collect()) == rows_of(kept.collect())
    for hour in (3, 5):
        at = f"2024-01-01T0{hour}:00:00Z"
        assert rows_of(R.recovery_plan(kept, at).collect()) == rows_of(R.recovery_plan(log, at).collect())


def test_longest_prefix_in_scope(spark):
    log = _log(spark, *[(key, C, "v", _t(1)) for key in ("a/b/c", "a/x", "A/x", "top", "a%/x")])
    scoped = R.scope_prefixes(log, [("b", "a/"), ("b", "a/b/"), ("b", "a/"), ("b", "a%"), ("other", "")])
    assert {(r.key, r.prefix) for r in scoped.collect()} == {("a/b/c", "a/b/"), ("a/x", "a/"), ("a%/x", "a%")}
    assert {(r.key, r.prefix) for r in R.scope_prefixes(log, None).collect()} == {
        ("a/b/c", "a/"), ("a/x", "a/"), ("A/x", "A/"), ("top", ""), ("a%/x", "a%/")}
    assert R.scope_prefixes(log, []).count() == 0


def test_listing_and_log_are_reconciled_and_missed_events_added_once(spark):
    log = _log(spark, ("same", C, "v1", _t(1)), ("other", C, "v1", _t(1)), ("log only", C, "v1", _t(1)), ("gone", D, "m", _t(2)),
               ("plain", C, None, _t(1)))
    listed = [("same", "v1", False, 1), ("other", "v2", False, 2), ("other", "v1", False, 1), ("old%20one", "v0", False, 1),
              ("gone", "m", True, 2), ("plain", "null", False, 1), ("plain", "null", False, 3)]
    versions = spark.createDataFrame([("b", key, version, None, marker, _t(hour), 1, "S") for key, version, marker, hour in listed], OBJECT_VERSIONS)
    assert rows_of(V.log_listing_reconciliation(log, versions).collect()) == rows_of([
        ("b", "other", "v1", "v2", "other_version"), ("b", "log only", "v1", None, "only_in_log"),
        ("b", "old one", None, "v0", "only_in_listing")])
    missed = V.missed_events(versions.union(versions), log)
    assert rows_of(missed.collect()) == rows_of([
        ("b", "other", "v2", C, _t(2), None), ("b", "old one", "v0", C, _t(1), None), ("b", "plain", "null", C, _t(3), None)])
    repaired = log.unionByName(missed, allowMissingColumns=True)
    assert V.missed_events(versions, repaired).count() == 0


def test_a_dump_belongs_to_the_longest_name(spark):
    hosts = spark.createDataFrame([("orders", "db.one", 1), ("orders_old", "db.one", 2), ("Orders", "db.one", 3), ("none", "db.one", 4),
                                   ("orders", "db.two", 0)], "db_name string, db_host string, position long")
    dumps = spark.createDataFrame([("db_one/orders.tar.gz", 1, _t(1)), ("db_one/orders_old.tar.gz", 2, _t(5)), ("db_one/z_orders.tar.gz", 3, _t(1)),
                                   ("db_two/orders.tar.gz", 4, _t(9)), ("db_one/orders.log", 5, _t(9))], TABLES["database_dumps"])
    assert rows_of(V.database_restore_plan(dumps, hosts).collect()) == rows_of([
        ("orders", "db.one", "ok", 2, "db_one/z_orders.tar.gz", 3, _t(1)),
        ("orders_old", "db.one", "ok", 1, "db_one/orders_old.tar.gz", 2, _t(5)),
        ("Orders", "db.one", "no_dump", 0, None, None, None), ("none", "db.one", "no_dump", 0, None, None, None)])


def _inventory(spark, kind: str, configs: list[dict]):
    return spark.createDataFrame([(f"arn{i}", "1", "r", kind, str(i), _t(1), None, json.dumps(c)) for i, c in enumerate(configs)],
                                 TABLES["inventory"])


def test_recovery_points_and_their_restore_options(spark):
    point = lambda name, kind, created, status="COMPLETED", vault="main", **more: {
        "vault": vault, "resource_name": name, "resource_type": kind, "status": status, "role_arn": "role",
        "created": f"2024-01-0{created}T00:00:00Z", **more}
    inventory = _inventory(spark, "recovery_point", [
        point("table", "DynamoDB", 1), point("table", "DynamoDB", 3, is_encrypted=True, key_arn="k1"), point("table", "DynamoDB", 4, "EXPIRED"),
        point("table", "DynamoDB", 5, vault="other"), point("table", "DynamoDB", 3), point("files", "EFS", 1, key_arn="k1"),
        point("data", "S3", 1, is_encrypted=True, key_arn="k2"), point("disk", "EBS", 1)])
    mapping = spark.createDataFrame([("table", "old", 1), ("table", "new", 2), ("files", "fs", 3), ("data", "d", 4), ("disk", "d", 5),
                                     ("absent", "d", 6)], "source_resource string, dst_resource string, position long")
    picked = GA.pick_recovery_points(inventory, mapping, "main")
    assert rows_of(picked.collect()) == rows_of([
        ("table", "new", "arn1", "DynamoDB", "role", "k1", "ok"), ("files", "fs", "arn5", "EFS", "role", None, "ok"),
        ("data", "d", "arn6", "S3", "role", "k2", "ok"), ("disk", "d", "arn7", "EBS", "role", None, "unsupported_type"),
        ("absent", "d", None, None, None, None, "no_recovery_point")])
    keys = spark.createDataFrame([("k1", "CUSTOMER"), ("k1", "CUSTOMER"), ("k2", "AWS")], TABLES["encryption_keys"])
    options = GA.restore_request_options(GA.chosen_recovery_points(inventory, mapping, "main"), keys)
    assert {(r.source_resource, r.option): r.value for r in options.collect()} == {
        ("table", "targetTableName"): "new", ("table", "encryptionType"): "KMS", ("table", "kmsMasterKeyArn"): "k1",
        ("files", "newFileSystem"): "false", ("files", "file-system-id"): "fs", ("files", "Encrypted"): "false",
        ("data", "DestinationBucketName"): "d", ("data", "NewBucket"): "false", ("data", "CreationToken"): "bucket-restore",
        ("data", "Encrypted"): "true", ("data", "EncryptionType"): "SSE-S3"}
    assert options.count() == 11


def test_latest_search_snapshot(spark):
    snapshot = lambda repository, name, end, *indices: {"repository": repository, "snapshot": name, "end_time_in_millis": end, "indices": indices}
    inventory = _inventory(spark, "search_snapshot", [
        snapshot("r", "s1", 1, "old"), snapshot("r", "s2", 2, "logs", ".hidden"), snapshot("r", "s3", 2, "b", ".x", "a"), snapshot("q", "s1", 9)])
    assert rows_of(r[:] for r in GA.latest_snapshot_indices(inventory, skip_hidden=True).collect()) == rows_of([
        ("r", "s3", 2, "b,a"), ("q", "s1", 9, "")])
    assert {(r.repository, r.snapshot) for r in GA.latest_snapshot_indices(inventory, "s1").collect()} == {("r", "s1"), ("q", "s1")}


def test_settings_that_differ_from_a_target(spark):
    rows = [("E1", "1", None, "acl-1", "TLSv1", [], []), ("E2", "1", None, None, None, [], []), ("E3", "1", None, "acl-0", "TLSv1.2_2021", [], [])]
    distributions = spark.createDataFrame(rows, TABLES["distributions"])
    assert rows_of(CA.tls_drift(distributions, "TLSv1.2_2021").collect()) == rows_of([
        ("E1", "TLSv1", "TLSv1.2_2021"), ("E2", None, "TLSv1.2_2021")])
    assert rows_of(CA.firewall_acl_drift(distributions, "acl-0").collect()) == rows_of([("E1", "acl-1", "acl-0"), ("E2", None, "acl-0")])
    assert rows_of(CA.firewall_acl_drift(distributions, "acl-0", only_if_unset=True).collect()) == rows_of([("E2", None, "acl-0")])
