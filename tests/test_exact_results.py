"""Results worked out by hand for jobs on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import rows_of
from stratalog.operators import access_audits as AA
from stratalog.operators import cdn_audits as CA
from stratalog.operators import versions as V
from stratalog.plans import audits, logs
from stratalog.schemas import INVENTORY, OBJECT_EVENTS, OBJECT_VERSIONS
from stratalog.sources import eventlog as E

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
C, D = "Object Created", "Object Deleted"


def _inventory(spark, kind, configs):
    rows = [(f"arn:{i}", "1", "r", kind, str(i), T0, None, json.dumps(c)) for i, c in enumerate(configs)]
    return spark.createDataFrame(rows, INVENTORY)


def test_numeric_bucket_names_stay_text(spark, tmp_path):
    rows = [("007", "k", "v", C, T0, "01", None, T0)]
    spark.createDataFrame(rows, OBJECT_EVENTS).write.parquet(str(tmp_path / "object_events.parquet"))
    assert [r.bucketname for r in logs.dedupe_event_log(spark, str(tmp_path)).collect()] == ["007"]


def test_quarantined_line_keeps_the_bad_time(spark, tmp_path):
    (tmp_path / "log.json").write_text('{"eventTime": "yesterday", "bucketName": "b", "key": "k", "eventName": "x"}\n')
    read = E.read_event_log(spark, str(tmp_path / "log.json"))
    assert read.events.count() == 0
    assert json.loads(read.quarantine.first().line)["eventTime"] == "yesterday"


def test_zone_lines_with_breaks_and_backslashes(spark, tmp_path):
    values = ["one\ntwo", "back\\slash", "\\010", "end\r"]
    config = {"zone": "z.", "name": "n.", "type": "TXT", "ttl": 60, "values": values}
    _inventory(spark, "dns_record_set", [config]).write.parquet(str(tmp_path / "inventory.parquet"))
    lines = [r.line.split("\t", 4)[4] for r in audits.export_dns_zones(spark, str(tmp_path)).collect()]
    assert sorted(lines) == sorted(values)


def test_repeated_markers_count_once(spark):
    rows = [("b", "gone", "m", True, True, T0, None, None)] * 3 + [("b", "kept", "v", True, False, T0, 1, "S")]
    got = V.expired_delete_markers(spark.createDataFrame(rows, OBJECT_VERSIONS)).collect()
    assert [(r.key, r.markers) for r in got] == [("gone", 1)]


def test_membership_without_an_id_hides_no_other(spark):
    user = _inventory(spark, "directory_user", [{"store_id": "s", "username": "ann", "user_id": "u1"}])
    member = _inventory(spark, "group_membership", [
        {"store_id": "s", "group_id": "g", "user_id": "u1"},
        {"store_id": "s", "group_id": "g", "user_id": "u1", "membership_id": "m1"}])
    got = AA.resolve_memberships(user.union(member), None, "g").collect()
    assert [(r.membership_id, r.import_id, r.status) for r in got] == [("m1", "s/m1", "ok")]


def test_import_ids_of_directory_users(spark):
    users = _inventory(spark, "directory_user", [
        {"store_id": "s1", "username": "ann", "user_id": "u2"}, {"store_id": "s1", "username": "ann", "user_id": "u1"},
        {"store_id": "s2", "username": "ann", "user_id": "u9"}, {"store_id": "s1", "username": "bob"}])
    assert rows_of(AA.directory_user_import_ids(users, None).collect()) == rows_of([
        ("ann", "s1", "u1", "s1/u1", "ok"), ("ann", "s2", "u9", "s2/u9", "ok"), ("bob", None, None, None, "no_user")])


def test_origin_overrides(spark):
    distributions = spark.createDataFrame([("E1", [("o1", "a.example"), ("o2", None)])],
                                          "id string, origins array<struct<id:string,domain:string>>")
    overrides = spark.createDataFrame([("E1", "o1", "x.example", 1), ("E1", "o1", "a.example", 2), ("E1", "o2", "b.example", 3),
                                       ("E1", "o3", "c.example", 4), ("E9", "o1", "d.example", 5)],
                                      "distribution_id string, origin_id string, new_domain string, position int")
    assert rows_of(CA.origin_override_plan(distributions, overrides).collect()) == rows_of([
        ("E1", "o1", "a.example", "a.example", "unchanged"), ("E1", "o2", None, "b.example", "changed"),
        ("E1", "o3", None, "c.example", "unknown_origin"), ("E9", "o1", None, "d.example", "unknown_distribution")])


def test_sizes_count_versions_only_while_they_live(spark):
    day = lambda n, hour=1: dt.datetime(2024, 1, n, hour, tzinfo=UTC)
    listing = [("b", "a%20b", "v1", False, False, day(1), 10, "S"), ("b", "a%20b", "v2", True, False, day(3), 30, "S"),
               ("b", "gone", "v3", False, False, day(2), 5, "S"), ("b", "gone", "m", True, True, day(3), None, None),
               ("c", "late", "v5", True, False, day(4), 7, "S")]
    log = [("b", "a b", "v2", C, day(3), "01", None, day(3)), ("b", "unlisted", "v9", C, day(2), None, None, day(2))]
    got = V.object_size_history(spark.createDataFrame(listing, OBJECT_VERSIONS), spark.createDataFrame(log, OBJECT_EVENTS))
    assert rows_of((r.bucketname, r.day.day, *r[2:]) for r in got.collect()) == rows_of([
        ("b", 1, 1, 10, 0), ("b", 2, 3, 15, 1), ("b", 3, 2, 30, 1), ("b", 4, 2, 30, 1), ("c", 4, 1, 7, 0)])


@pytest.mark.parametrize(("dbs", "expected"), [
    ([("shop", "db.one", 0)], {("shop_db_one.gz", "shop")}),
    ([("shop", "db.one", 0), ("shop", "db.two", 1)], {("shop_db_two.gz", "shop")}),
    ([("", "db.one", 0), (None, "db.one", 1), ("shop", None, 2)], {("shop_db_one.gz", ""), ("db_one", "")}),
    ([("a", "", 0), ("shop_db", "one", 1)], {("aa", "a"), ("shop_db_one.gz", "shop_db")}),
    ([], set()),
])
def test_dump_names(spark, dbs, expected):
    keys = ["shop_db_one.gz", "shop_db_two.gz", "db_one", "aa", ""]
    versions = spark.createDataFrame([("b", key, "v", True, False, T0, 1, "S") for key in keys], OBJECT_VERSIONS)
    control = spark.createDataFrame(dbs, "db_name string, db_host string, position int")
    assert {(r.key, r.db_name) for r in V.match_backup_keys(versions, control).collect()} == expected
