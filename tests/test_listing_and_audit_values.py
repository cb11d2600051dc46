"""Expected rows, worked out by hand, of jobs whose results drive restores and reviews."""

from __future__ import annotations

import datetime as dt
import json

from conftest import rows_of

from stratalog.operators import access_audits, config_audits
from stratalog.operators import versions as V
from stratalog.schemas import TABLES

T0 = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)


def _day(n: int) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


def _buckets(spark):
    rows = [("b1", "1", "r", "Enabled", None, T0), ("b2", "1", "r", "Suspended", None, T0), ("b3", "1", "r", None, None, T0),
            ("b4", "1", "r", "enabled", None, T0), ("My-WebSite", "1", "r", "Enabled", None, T0),
            ("app-SRC", "1", "r", "Enabled", None, T0), ("data-resource", "2", "r", "Enabled", None, T0),
            ("sr-c", "2", "q", "Enabled", None, T0)]
    return spark.createDataFrame(rows, TABLES["buckets"])


def _versions(spark):
    marker = lambda bucket, key, version, latest, day: (bucket, key, version, latest, True, _day(day), None, None)
    rows = [marker("b1", "a%20b", "m1", True, 3), marker("b1", "a%20b", "m1", True, 3), marker("b1", "a%20b", "m0", False, 1),
            ("b1", "a%20b", "v0", False, False, _day(0), 5, "S"), marker("b1", "c+d", "m2", False, 1),
            ("b1", "c+d", "v3", True, False, _day(2), 5, "S"), marker("b2", "x", "m3", True, 1),
            marker("b3", "x", "m4", True, 1), marker("b4", "x", "m5", True, 1), marker("unlisted", "x", "m6", True, 1)]
    return spark.createDataFrame(rows, TABLES["object_versions"])


def test_undelete_plan_and_summary(spark):
    plan = V.undelete_plan(_versions(spark), _buckets(spark))
    every = [("b1", "a b", "m0", _day(1)), ("b1", "a b", "m1", _day(3)), ("b1", "c+d", "m2", _day(1))]
    assert rows_of(plan.collect()) == rows_of(every)
    assert rows_of(V.undelete_summary(plan).collect()) == [("b1", 3, 2)]
    latest = V.undelete_plan(_versions(spark), _buckets(spark), latest_only=True)
    assert rows_of(latest.collect()) == rows_of(every[1:2])


def test_distinct_object_keys(spark):
    keys = [("b", "%2541"), ("b", "a+b"), ("b", "100%"), ("b", "a%2Bb"), ("b", "%C3%A9"), ("b", "é"), ("b", "%FF"), ("", "k"),
            (None, "k"), ("b", ""), ("b", None), ("c", "a+b")]
    got = V.distinct_object_keys(spark.createDataFrame(keys, "bucketname string, key string"))
    assert rows_of(got.collect()) == rows_of([("b", "%41"), ("b", "a+b"), ("b", "100%"), ("b", "é"), ("b", "�"), ("c", "a+b")])


def test_versioned_buckets(spark):
    got = config_audits.versioned_buckets(_buckets(spark))
    assert rows_of(got.collect()) == rows_of([("b1", "1", "r"), ("sr-c", "2", "q")])


def test_direct_assignments(spark):
    def row(n: int, **config: str):
        return (f"arn{n}", "1", "r", "sso_assignment", f"id{n}", T0, None, json.dumps(config))

    grant = {"account_id": "1", "permission_set": "ps-Admin", "principal_type": "USER", "principal_id": "u1"}
    rows = [row(1, **grant), row(1, **grant), row(2, **grant), row(3, **grant | {"principal_type": "GROUP"}),
            row(4, **grant | {"principal_type": "user"}), row(5, **grant | {"permission_set": "ps-admin"}),
            row(6, **grant | {"permission_set": "ps-Billing", "principal_id": "u2"})]
    got = access_audits.direct_assignments(spark.createDataFrame(rows, TABLES["inventory"]), ["ps-Admin", "ps-Billing"])
    assert rows_of(got.collect()) == rows_of([("1", "ps-Admin", "u1"), ("1", "ps-Billing", "u2")])
