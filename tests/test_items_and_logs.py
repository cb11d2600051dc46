"""Item import and copy laws, log hygiene laws, approximate aggregates and the
substring join fallback."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import rows_of
from stratalog.operators import items as I
from stratalog.operators import versions as V
from stratalog.schemas import ITEM_SOURCE, ITEM_TARGET, OBJECT_EVENTS, OBJECT_VERSIONS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def _items(spark):
    src = spark.createDataFrame([
        (1, "t", "a", "12", "1.5", "x", "2026-03-01T00:00:00Z"),
        (5, "t", "a", "007", None, "y\u0000z", "2026-03-02T00:00:00Z"),
        (2, "t", "b", "-1", "", "½", "2026-03-01T00:00:00Z"),
        (3, "T", "b", " 42", "١٢", "label", "2026-03-01T00:00:00Z")], ITEM_SOURCE)
    dst = spark.createDataFrame([
        (10, "t", "a", "1", "1", "old", "wh-1"), (11, "t", "c", "9", "9", "keep", None),
        (12, "t", "b", "-2", "", "½", "wh-2"), (13, "t", "b", "-1", "", "½", "wh-3")], ITEM_TARGET)
    return src, dst


def test_import_items_types_and_newest_row(spark):
    src, _ = _items(spark)
    got = {(r.tenant_id, r.sku): r for r in I.import_items(src).collect()}
    assert set(got) == {("t", "a"), ("t", "b"), ("T", "b")}
    a = got[("t", "a")]
    assert a.line_no == 5
    assert a.item["quantity"].N == "007" and a.item["unit_price"].S == "" and a.item["label"].S == "y\u0000z"
    assert a.item["tenant_id"].S == "t" and "line_no" not in a.item
    b = got[("t", "b")].item
    assert (b["quantity"].S, b["unit_price"].S, b["label"].S) == ("-1", "", "½")
    assert got[("T", "b")].item["quantity"].S == " 42" and got[("T", "b")].item["unit_price"].S == "١٢"


def test_export_json_parses_to_typed_item(spark):
    src, _ = _items(spark)
    docs = {(r.tenant_id, r.sku): json.loads(r.item_json) for r in I.export_items_json(I.import_items(src)).collect()}
    assert docs[("t", "a")]["quantity"] == {"N": "007"}
    assert docs[("t", "a")]["label"] == {"S": "y\u0000z"}
    assert docs[("t", "b")]["unit_price"] == {"S": ""}


def test_upsert_copy_replaces_whole_items_and_is_idempotent(spark):
    src, dst = _items(spark)
    once = I.upsert_copy(src, dst)
    got = {(r.tenant_id, r.sku): r for r in once.collect()}
    assert got[("t", "a")].origin == "source" and got[("t", "a")].warehouse is None and got[("t", "a")].line_no == 5
    assert got[("t", "c")].origin == "target" and got[("t", "c")].updated is None
    assert got[("t", "b")].origin == "source"
    twice = I.upsert_copy(src, once.drop("origin", "updated"))
    assert rows_of(twice.drop("origin").collect()) == rows_of(once.drop("origin").collect())
    diff = {(r.tenant_id, r.sku): r.outcome for r in I.item_copy_diff(src, dst).collect()}
    assert diff == {("t", "a"): "replace", ("t", "b"): "unchanged", ("T", "b"): "insert", ("t", "c"): "keep"}


def _events(spark):
    t = T0
    rows = [("b", "k", "v1", "Object Created", t, "01", "ip1", t + dt.timedelta(seconds=5)),
            ("b", "k", "v1", "Object Created", t, "01", "ip2", t + dt.timedelta(seconds=2)),
            ("b", "k", "v1", "Object Created", t, "01", "ip2", t + dt.timedelta(seconds=2)),
            ("b", "k", None, "Object Deleted", t, None, None, t + dt.timedelta(hours=3)),
            ("b", "k", None, "Object Deleted", t, None, None, t + dt.timedelta(hours=4)),
            ("b", "", "v", "Object Created", t, "zz", None, t),
            ("b", "j", "v", "Weird", t, "0x1", None, t),
            ("b", "j", "v", "Object Tags Added", t, "", None, t)]
    return spark.createDataFrame(rows, OBJECT_EVENTS)
