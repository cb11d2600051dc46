"""Scalar expressions and file round trips: decoding, ordering, typing, CSV, JSON."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import os
import tempfile
import urllib.parse

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from stratalog.functions import percent_decode, sequencer_order
from stratalog.operators.items import typed_cell
from stratalog.schemas import OBJECT_EVENTS
from stratalog.sources import eventlog, listing, manifests

UTC = dt.timezone.utc


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="stratalog-io-")


def test_percent_decode_matches_standard_unquote(spark):
    cases = ["a%20b", "a+b", "100%", "caf%C3%A9", "%2541", "%E2%82", "%ff%fe", "%zz%4", "x%2", "plain",
             "%F0%9F%93%84", "%2B+%20", ""]
    df = spark.createDataFrame([(c,) for c in cases], "k string").select("k", percent_decode("k").alias("d"))
    assert {r.k: r.d for r in df.collect()} == {c: urllib.parse.unquote(c) for c in cases}


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet="0123456789abcdefABCDEF", max_size=30), min_size=40, max_size=80))
def test_sequencer_order_is_numeric(spark, values):
    values = values + ["", "0", "000", "ff", "FF", "0100", "1" + "0" * 40]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "s string")
    ordered = [r.s for r in df.orderBy(sequencer_order("s"), F.col("s")).collect()]
    numbers = [int(v, 16) if v else 0 for v in ordered]
    assert numbers == sorted(numbers)


def test_cell_typing_laws(spark):
    cells = {"12": "N", "007": "N", "-1": "S", "1.5": "S", "": "S", "½": "S", " 42": "S", "42 ": "S",
             "12\n": "S", "١٢": "S", "12345678901234567890": "N", None: "S"}
    df = spark.createDataFrame([(c,) for c in cells], "c string").select("c", typed_cell(F.col("c")).alias("t"))
    for r in df.collect():
        kind = "N" if r.t.N is not None else "S"
        assert kind == cells[r.c], r.c
        assert (r.t.N if kind == "N" else r.t.S) == (r.c if r.c is not None else "")
        assert (r.t.N is None) != (r.t.S is None)


# Made-up keys that stress CSV quoting: commas, quotes, line breaks, edge spaces.
ODD_KEYS = ['a,b', 'say "hi"', "line\nbreak", "cr\rreturn", "  edge  ", "tab\there", "café/文件 📄", "'single'"]


def test_manifests_round_trip_through_standard_csv(spark):
    plan = spark.createDataFrame(
        [("bkt-1", k, "restore", f"v{i}") for i, k in enumerate(ODD_KEYS)]
        + [("bkt-2", k, "delete", None) for k in ODD_KEYS], "bucketname string, key string, action string, version string")
    out = _scratch()
    manifests.write_manifests(plan, out, "restore")
    manifests.write_manifests(plan, out, "delete")
    seen = {}
    for action, width in [("restore", 3), ("delete", 2)]:
        for path in glob.glob(f"{out}/{action}/manifest_bucket=*/*.csv"):
            with open(path, newline="", encoding="utf-8") as fh:
                for row in csv.reader(fh):
                    assert len(row) == width
                    seen[(action, row[0], row[1])] = row[2] if width == 3 else None
    expected = {("restore", "bkt-1", k): f"v{i}" for i, k in enumerate(ODD_KEYS)}
    expected.update({("delete", "bkt-2", k): None for k in ODD_KEYS})
    assert seen == expected
    back = manifests.read_manifests(spark, out, "restore").unionByName(manifests.read_manifests(spark, out, "delete"))
    assert sorted((r.action, r.key, r.version or "") for r in back.collect()) == sorted(
        (a, k, v or "") for (a, _, k), v in expected.items())


def test_manifests_need_a_bucket_column(spark):
    plan = spark.createDataFrame([("k", "restore", "v")], "key string, action string, version string")
    try:
        manifests.write_manifests(plan, _scratch(), "restore")
    except ValueError:
        return
    raise AssertionError("a plan without bucketname must be rejected")


def test_conflict_report_has_header_and_keeps_empty_and_null(spark):
    rows = spark.createDataFrame([("b", ODD_KEYS[0], "v1", "Object Created", None),
                                  ("b", ODD_KEYS[0], "v2", "Object Created", "")],
                                 "bucketname string, key string, version string, eventname string, sequencer string")
    out = _scratch() + "/report"
    manifests.write_conflict_report(rows, out)
    [path] = glob.glob(f"{out}/*.csv")
    with open(path, newline="", encoding="utf-8") as fh:
        reader = csv.DictReader(fh)
        assert reader.fieldnames == ["bucketname", "key", "version", "sequencer"]
        assert sorted(r["version"] for r in reader) == ["v1", "v2"]
    back = {r.version: r.sequencer for r in manifests.read_conflict_report(spark, out).collect()}
    assert back == {"v1": None, "v2": ""}


def test_event_log_json_round_trip_and_quarantine(spark):
    t = dt.datetime(2026, 3, 2, 4, 5, 6, tzinfo=UTC)
    rows = [("b", k, None if i == 0 else f"v{i}", "Object Created", t, None if i % 2 else "0A",
             "192.0.2.1", t) for i, k in enumerate(ODD_KEYS)]
    rows.append(("b", "dup", "v", "Object Deleted", t, "01", None, t))
    rows.append(("b", "dup", "v", "Object Deleted", t, "01", None, t))
    log = spark.createDataFrame(rows, OBJECT_EVENTS)
    out = _scratch() + "/events"
    eventlog.write_event_log(log, out)
    lines = [json.loads(x) for p in glob.glob(f"{out}/*.json") for x in open(p, encoding="utf-8")]
    assert all("eventTime" in x and x["eventTime"] == "2026-03-02T04:05:06Z" for x in lines)
    assert sum("sequencer" not in x for x in lines) == sum(1 for r in rows if r[5] is None)
    # made-up broken lines: an unparseable time and a line that is not JSON
    with open(f"{out}/part-zz-broken.json", "w", encoding="utf-8") as fh:
        fh.write('{"eventTime": "2026-03-02 04:05:06", "bucketName": "b", "key": "bad"}\n{not json\n')
    got = eventlog.read_event_log(spark, out, with_source_ip=True)
    expected = [(r[0], r[1], r[2] if r[2] is not None else "null", r[3], t.replace(tzinfo=None), r[5], r[6])
                for r in rows]
    back = [(r.bucketname, r.key, r.version, r.eventname, r.eventtime, r.sequencer, r.sourceipaddress)
            for r in got.events.collect()]
    assert sorted(back, key=str) == sorted(expected, key=str)
    assert got.quarantine.count() == 2


def test_version_listing_csv_reader(spark):
    out = _scratch()
    text = ("bucketname,key,version,is_latest,is_delete_marker,last_modified,size,storage_class\n"
            'b,a%20b,v1,true,false,2026-03-01T00:00:01Z,10,STANDARD\n'
            'b,a+b,v2,,true,2026-03-01T00:00:02Z,,\n'
            'b,"q%22,x",null,false,false,2026-03-01T00:00:03Z,5,GLACIER\n'
            'b,"",v3,false,false,2026-03-01T00:00:04Z,1,STANDARD\n')
    with open(os.path.join(out, "listing.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = {r.version: r for r in listing.read_version_listing(spark, out).collect()}
    assert rows["v1"].key == "a b" and rows["v1"].is_latest is True and rows["v1"].size == 10
    assert rows["v2"].key == "a+b" and rows["v2"].is_latest is None and rows["v2"].is_delete_marker is True
    assert rows["v2"].size is None and rows["v2"].storage_class is None
    assert rows["null"].key == 'q",x'
    assert rows["v3"].key == ""
    assert rows["v1"].last_modified == dt.datetime(2026, 3, 1, 0, 0, 1)



def test_conflict_report_feeds_the_backfill(spark, tmp_path):
    from stratalog.plans import versions as jobs
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    tables = tmp_path / "tables"
    spark.createDataFrame([("b", "a b+c", "v1", True, False, t, 1, "S"), ("b", "a b+c", "v0", False, False, t, 1, "S")],
                          "bucketname string, key string, version string, is_latest boolean, "
                          "is_delete_marker boolean, last_modified timestamp, size long, storage_class string") \
        .write.parquet(str(tables / "object_versions.parquet"))
    conflicts = spark.createDataFrame([("b", "a b+c", "v1", "Object Created", None), ("b", "gone", "x", "Object Created", None)],
                                      "bucketname string, key string, version string, eventname string, sequencer string")
    manifests.write_conflict_report(conflicts, str(tmp_path / "report"))
    out = jobs.conflict_backfill(spark, str(tables), source_ip="198.51.100.7", out_dir=str(tmp_path / "out"),
                                 conflict_report=str(tmp_path / "report"))
    assert [(r.key, r.version, r.sourceipaddress) for r in out.collect()] == [("a b+c", "v1", "198.51.100.7")]
    missing = spark.read.option("header", "true").csv(str(tmp_path / "out" / "missing_keys")).collect()
    assert [r.key for r in missing] == ["gone"]


@settings(max_examples=2, deadline=None)
@given(st.lists(st.lists(st.sampled_from(list("%+0123456789abcdefABCDEFgz/ .é文") + ["%C3", "%A9", "%E6", "%96"]),
                         max_size=10).map("".join), min_size=50, max_size=120))
def test_percent_decode_agrees_with_unquote_on_generated_keys(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string").select("k", percent_decode("k").alias("d"))
    assert all(r.d == urllib.parse.unquote(r.k) for r in df.collect())


@settings(max_examples=2, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789 -.+\n½١٢a")), max_size=6), min_size=50, max_size=120))
def test_cell_typing_agrees_with_ascii_digit_rule(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string").select("c", typed_cell(F.col("c")).alias("t"))
    for r in df.collect():
        is_number = r.c != "" and all("0" <= ch <= "9" for ch in r.c)
        assert (r.t.N is not None) == is_number, repr(r.c)
