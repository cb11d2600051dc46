"""Inventory audits on small hand-built listings, one case per rule and branch."""

from __future__ import annotations

import datetime as dt
import json

from stratalog.operators import access_audits as AA
from stratalog.operators import cdn_audits as CA
from stratalog.operators import compute_audits as PA
from stratalog.operators import config_audits as GA
from stratalog.operators import versions as V
from stratalog.schemas import (BUCKETS, DISK_SNAPSHOTS, DISK_VOLUMES, DISTRIBUTIONS, INVENTORY,
                               OBJECT_VERSIONS)

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def _inv(spark, rows):
    """Made-up inventory rows for the tests: (resource_type, resource_id, config dict or raw text, tags)."""
    data = []
    for i, (rtype, rid, cfg, tags) in enumerate(rows):
        text = cfg if isinstance(cfg, str) else json.dumps(cfg)
        data.append((f"arn:cloud:{rtype}:r:1:{rid}", "1", "r", rtype, rid, T0, tags, text))
    return spark.createDataFrame(data, INVENTORY)


def test_stale_jobs_cutoff_is_exclusive(spark):
    inv = _inv(spark, [
        ("batch_job", "j1", {"status": "Suspended", "creation_time": "2026-03-14T23:59:59Z"}, None),
        ("batch_job", "j2", {"status": "Suspended", "creation_time": "2026-03-15T00:00:00Z"}, None),
        ("batch_job", "j3", {"status": "Active", "creation_time": "2026-03-01T00:00:00Z"}, None),
        ("batch_job", "j4", '{"status": "Suspended", "creation_ti', None),
    ])
    inv = inv.unionByName(inv)  # exact repeats count once
    assert [r.job_id for r in GA.stale_batch_jobs(inv, "2026-03-15").collect()] == ["j1"]
    totals = GA.stale_batch_jobs_totals(inv, "2026-03-15").first()
    assert (totals.scanned, totals.matched) == (4, 1)


def test_snapshot_lineage_orphans_and_report(spark):
    snaps = spark.createDataFrame([
        ("s1", "1", "r", "Created by CreateImage(i-1) for ami-2 from vol-3", T0, 8, "vol-a", "completed"),
        ("s2", "1", "r", "manual", T0, 8, None, "completed"),
        ("s3", "1", "r", "Nightly BACKUP", T0, 8, "vol-x", "completed"),
        ("s4", "1", "r", "Copied from x", T0, 8, None, "completed"),
        ("s5", "1", "r", "note\nCreated by CreateImage(i-9) for ami-9 more", T0, 8, None, "completed"),
        ("s6", "1", "r", None, T0, 8, None, "completed"),
    ], DISK_SNAPSHOTS)
    vols = spark.createDataFrame([("vol-a", "1", "r", "gp2", "in-use", 8, 100, T0, None, None, None)], DISK_VOLUMES)
    inv = _inv(spark, [("instance", "i-1", {"state": "running"}, None), ("image", "ami-9", {"name": "x"}, None)])
    lin = {r.snapshot_id: r for r in PA.snapshot_lineage(snaps, vols, inv).collect()}
    assert (lin["s1"].instance_id, lin["s1"].image_id) == ("i-1", "ami-2")
    assert (lin["s1"].volume_exists, lin["s1"].instance_exists, lin["s1"].image_exists) == (True, True, False)
    assert (lin["s2"].instance_id, lin["s2"].instance_exists, lin["s2"].volume_exists) == ("", None, False)
    assert lin["s3"].volume_exists is False and lin["s1"].size == "8gb"
    assert (lin["s5"].instance_id, lin["s5"].image_id, lin["s5"].image_exists) == ("i-9", "ami-9", True)
    orphans = {r.snapshot_id for r in PA.orphan_snapshots(PA.snapshot_lineage(snaps, vols, inv)).collect()}
    assert orphans == {"s1", "s2", "s6"}
    report = {r.snapshot_id: r.orphan for r in PA.snapshot_cleanup_report(PA.snapshot_lineage(snaps, vols, inv)).collect()}
    assert report == {"s1": True, "s2": True, "s3": False, "s4": False, "s5": False, "s6": True}


def test_unused_volumes_reasons_and_tags(spark):
    tags = [{"key": "b", "value": "2"}, {"key": "a", "value": "1"}, {"key": "a", "value": "1"}]
    vols = spark.createDataFrame([
        ("v1", "1", "r", "gp2", "available", 8, 100, T0, None, None, tags),
        ("v2", "1", "r", "gp2", "available", 8, 100, T0, "", [], None),
        ("v3", "1", "r", "gp2", "available", 8, 100, T0, "snap-gone", None, []),
        ("v4", "1", "r", "gp2", "available", 8, 100, T0, "snap-ok", None, None),
        ("v5", "1", "r", "gp2", "in-use", 8, 100, T0, None, None, None),
    ], DISK_VOLUMES)
    snaps = spark.createDataFrame([("snap-ok", "1", "r", "d", T0, 8, "v9", "completed")], DISK_SNAPSHOTS)
    out = {r.volume_id: r for r in PA.unused_volumes(vols, snaps).collect()}
    assert set(out) == {"v1", "v2", "v3", "v4"}
    assert out["v1"].tags == ["a=1", "b=2"] and out["v2"].tags == []
    assert [out[v].reason for v in ["v1", "v2", "v3", "v4"]] == ["no_snapshot", "no_snapshot", "snapshot_missing", None]
    assert [out[v].candidate for v in ["v1", "v3", "v4"]] == [True, True, False]


def test_volume_migration_iops_and_environment(spark):
    att = lambda i: [{"instance_id": i, "device": "/dev/sdf", "state": "attached"}]
    vols = spark.createDataFrame([
        ("v1", "1", "r", "gp2", "in-use", 8, 900, T0, None, att("i-1"), None),
        ("v2", "1", "r", "gp2", "in-use", 8, 3000, T0, None, att("i-2"), None),
        ("v3", "1", "r", "gp2", "in-use", 8, 16000, T0, None, att("i-1") + att("i-3"), None),
        ("v4", "1", "r", "gp3", "in-use", 8, 16000, T0, None, att("i-1"), None),
        ("v5", "1", "r", "gp2", "available", 8, 16000, T0, None, [], None),
    ], DISK_VOLUMES)
    inv = _inv(spark, [("instance", "i-1", {}, [{"key": "Environment", "value": "Prod"},
                                                 {"key": "Environment", "value": "dev"}]),
                       ("instance", "i-2", {}, [{"key": "Environment", "value": " prod"}])])
    rows = sorted((r.volume_id, r.instance_id, r.environment, r.iops)
                  for r in PA.volume_migration_plan(vols, inv).collect())
    assert rows == [("v1", "i-1", "prod", None), ("v2", "i-2", " prod", 3000),
                    ("v3", "i-1", "prod", 16000), ("v3", "i-3", None, 16000)]
    assert {r.volume_id for r in PA.volume_migration_plan(vols, inv, "PROD").collect()} == {"v1", "v3"}


def _walk(vols, snaps):
    """Brute-force ancestry, step by step with a visited set."""
    vol_snap = {v: s for v, s in vols}
    snap_vol = dict(snaps)
    out = {}
    for v in vol_snap:
        cur, seen, depth = v, {v}, 0
        while True:
            s = vol_snap.get(cur)
            if not s or s not in snap_vol:
                break
            nxt = snap_vol[s]
            if not nxt or nxt not in vol_snap or nxt in seen:
                break
            cur, depth = nxt, depth + 1
            seen.add(cur)
        out[v] = (cur, depth)
    return out


def test_volume_ancestry_matches_brute_force_with_cycles(spark):
    # chain c3 -> c2 -> c1; cycle a -> b -> c -> a with tail t -> a; self loop s; missing links
    vols = [("c1", None), ("c2", "sn-c1"), ("c3", "sn-c2"), ("a", "sn-c"), ("b", "sn-a"), ("c", "sn-b"),
            ("t", "sn-a"), ("s", "sn-s"), ("m", "sn-missing"), ("e", ""), ("d", "sn-gone-vol")]
    snaps = [("sn-c1", "c1"), ("sn-c2", "c2"), ("sn-a", "a"), ("sn-b", "b"), ("sn-c", "c"), ("sn-s", "s"),
             ("sn-gone-vol", "nope")]
    vdf = spark.createDataFrame([(v, "1", "r", "gp2", "in-use", 8, 1, T0, s, None, None) for v, s in vols],
                                DISK_VOLUMES)
    sdf = spark.createDataFrame([(s, "1", "r", "d", T0, 8, v, "completed") for s, v in snaps], DISK_SNAPSHOTS)
    got = {r.volume_id: (r.root_volume_id, r.depth) for r in PA.volume_snapshot_ancestry(spark, vdf, sdf).collect()}
    assert got == _walk(vols, snaps)
    chain_only = [v for v in vols if v[0].startswith("c")]
    cdf = vdf.filter(vdf.volume_id.isin([v for v, _ in chain_only]))
    got = {r.volume_id: (r.root_volume_id, r.depth) for r in PA.volume_snapshot_ancestry(spark, cdf, sdf).collect()}
    assert got == _walk(chain_only, snaps)


def test_exposure_findings_first_match(spark):
    beh = lambda t, m, s, k: {"target_origin_id": t, "allowed_methods": m, "trusted_signers": s,
                               "trusted_key_groups": k}
    dists = spark.createDataFrame([
        ("d1", "1", ["a.example"], None, "TLSv1", [
            {"id": "o1", "domain": "wild.objects.example.net", "access_identity": "oai-1"},
            {"id": "o2", "domain": "put.objects.example.net", "access_identity": "oai-2"},
            {"id": "o3", "domain": "clean.objects.example.net", "access_identity": ""},
            {"id": "o4", "domain": "open.objects.example.net", "access_identity": "oai-4"},
            {"id": "o5", "domain": "nobody.objects.example.net", "access_identity": "oai-5"}],
         [beh("o1", ["GET", "PUT"], True, False), beh("o2", ["GET", "PUT"], True, False),
          beh("o3", ["GET"], False, False), beh("o4", ["GET"], False, False), beh("o4", ["GET"], None, True)]),
    ], DISTRIBUTIONS)
    buckets = spark.createDataFrame([
        ("wild", "1", "r", "Enabled", '{"Statement": {"Effect": "Deny", "Action": "s3:*"}}', T0),
        ("put", "1", "r", "Enabled", '{"Statement": [{"Action": ["s3:GetObject"]}]}', T0),
        ("open", "1", "r", "Enabled", "{not json", T0)], BUCKETS)
    origins = CA.origins_with_identity(dists)
    assert sorted((r.origin_id, r.behavior_index) for r in origins.collect()) == [
        ("o1", 0), ("o2", 1), ("o4", 3), ("o4", 4)]
    found = {(r.origin_id, r.behavior_index): r.finding for r in CA.exposure_findings(origins, buckets).collect()}
    assert found == {("o1", 0): "insecure_policy", ("o2", 1): "insecure_method", ("o4", 3): "insecure_access_viewer"}


def test_flatten_dns_alias_default_ttl(spark):
    inv = _inv(spark, [
        ("dns_record_set", "z/a/A", {"zone": "z.", "name": "a.z.", "type": "A", "ttl": None,
                                     "values": [], "alias_target": "lb.example."}, None),
        ("dns_record_set", "z/b/A", {"zone": "z.", "name": "b.z.", "type": "A", "ttl": 60,
                                     "values": ["1.1.1.1", "2.2.2.2"], "alias_target": None}, None)])
    lines = sorted((r.name, r.position, r.line) for r in GA.flatten_dns_records(inv).collect())
    assert lines == [("a.z.", 0, "a.z.\t300s\tIN\tA\tlb.example. ; Alias"),
                     ("b.z.", 0, "b.z.\t60s\tIN\tA\t1.1.1.1"), ("b.z.", 1, "b.z.\t60s\tIN\tA\t2.2.2.2")]


def test_find_parameters_whole_segments(spark):
    inv = _inv(spark, [("parameter", n, {"name": n, "value": v}, None)
                       for n, v in [("/a/b", "x"), ("/a/bc", "x"), ("/a/b/c", "xy"), ("/a", "x")]])
    names = lambda p, v, e=True: sorted(r.name for r in GA.find_parameters(inv, p, v, e).collect())
    assert names("/a/b", "x") == ["/a/b"]
    assert names("/a/b/", "x", False) == ["/a/b", "/a/b/c"]
    assert names("/", "x") == ["/a", "/a/b", "/a/bc"]


def test_select_by_tags_and_or(spark):
    inv = _inv(spark, [("instance", "i-1", {}, [{"key": "env", "value": "prod"}, {"key": "team", "value": "a"}]),
                       ("instance", "i-2", {}, [{"key": "env", "value": "dev"}, {"key": "team", "value": "a"}]),
                       ("image", "m-1", {}, [{"key": "env", "value": "prod"}, {"key": "team", "value": "b"}]),
                       ("instance", "i-3", {}, None)])
    got = lambda types, f: sorted(r.name for r in GA.select_resources_by_tags(inv, types, f).collect())
    assert got(["instance", "image"], {"env": "prod", "team": ["a", "b"]}) == ["i-1", "m-1"]
    assert got(["instance"], {"env": ["prod", "dev"]}) == ["i-1", "i-2"]
    assert got(["instance"], {}) == ["i-1", "i-2", "i-3"]


def test_revocation_plan_with_and_without_delete(spark):
    # made-up users, key ids and device serials for the test
    grants = spark.createDataFrame([
        ("u", "access_key", "AK1", "1", "Active", T0), ("u", "mfa_device", "arn:mfa/u", "1", None, T0),
        ("u", "mfa_device", "arn:u2f/u", "1", None, T0), ("u", "group", "g1", "1", None, T0),
        ("u", "user", "u", "1", None, T0), ("other", "access_key", "AK2", "1", None, T0)],
        "username string, kind string, grant_id string, account_id string, status string, created_at timestamp")
    users = spark.createDataFrame([("u",)], "username string")
    plain = sorted((r.kind, r.grant_id, r.action) for r in AA.revocation_plan(spark, grants, users).collect())
    assert plain == [("access_key", "AK1", "deactivate"), ("mfa_device", "arn:mfa/u", "deactivate"),
                     ("mfa_device", "arn:u2f/u", "deactivate")]
    full = sorted((r.step, r.kind, r.grant_id, r.action) for r in AA.revocation_plan(spark, grants, users, True).collect())
    assert (5, "mfa_device", "arn:mfa/u", "delete") in full and (5, "mfa_device", "arn:u2f/u", "delete") not in full
    assert (7, "group", "g1", "remove") in full and (8, "user", "u", "delete") in full


def test_latest_version_prefers_flag_and_exact_keys(spark):
    rows = [("b", "a.txt", "v1", None, False, T0), ("b", "a.txt.bak", "v9", None, False, T0 + dt.timedelta(days=1)),
            ("b", "x", "m", True, True, T0), ("b", "x", "v2", False, False, T0 + dt.timedelta(days=2))]
    versions = spark.createDataFrame([r + (1, "S") for r in rows], OBJECT_VERSIONS)
    wanted = spark.createDataFrame([("b", "a.txt"), ("b", "x")], "bucketname string, key string")
    got = {r.key: r.version for r in V.latest_version(versions, wanted).collect()}
    assert got == {"a.txt": "v1", "x": "m"}


def test_tls_target_is_validated(spark):
    dists = spark.createDataFrame([], DISTRIBUTIONS)
    try:
        CA.tls_drift(dists, "TLSv9")
    except ValueError:
        return
    raise AssertionError("unknown protocol accepted")


def test_scope_columns_keep_accounts_apart(spark):
    snaps = spark.createDataFrame([
        ("s1", "111", "r", "Created by CreateImage(i-1) for ami-1", T0, 8, "vol-1", "completed"),
        ("s2", "222", "r", "Created by CreateImage(i-1) for ami-1", T0, 8, "vol-1", "completed")], DISK_SNAPSHOTS)
    vols = spark.createDataFrame([("vol-1", "111", "r", "gp2", "in-use", 8, 100, T0, None, None, None)], DISK_VOLUMES)
    inv = spark.createDataFrame([("arn:1", "111", "r", "image", "ami-1", T0, None, "{}")], INVENTORY)
    scoped = {r.snapshot_id: (r.volume_exists, r.image_exists)
              for r in PA.snapshot_lineage(snaps, vols, inv, scope=("account_id", "region")).collect()}
    assert scoped == {"s1": (True, True), "s2": (False, False)}
    unscoped = {r.snapshot_id: (r.volume_exists, r.image_exists) for r in PA.snapshot_lineage(snaps, vols, inv).collect()}
    assert unscoped == {"s1": (True, True), "s2": (True, True)}
