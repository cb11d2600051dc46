"""Point-in-time recovery over an object change log.

An object is ``(bucketname, key)``, compared exactly. ``T`` is a recovery point:
an inclusive upper bound on ``eventtime``. The log is large and skewed (one object
may hold a sizeable share of all rows), so per-object work is written as:

* aggregates with map-side combine (``groupBy(object).agg(max(...))``), which
  collapse a hot object inside each task before anything is shuffled and settle all
  objects but those with ties; and
* joins keyed on ``(bucketname, key, eventtime)`` to fetch the rows of tied seconds,
  which spread a hot object over its distinct seconds.

No operator uses a window over a whole object's history.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalog.functions import sequencer_order, version_text
from stratalog.schemas import LOG_COLUMNS

OBJECT = ["bucketname", "key"]
CREATED = "Object Created"
DELETED = "Object Deleted"

_POINT_RE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")


def recovery_point(at: str | _dt.datetime) -> _dt.datetime:
    """Validate a recovery point and return it as an aware UTC datetime.

    Text must be exactly ``yyyy-MM-ddTHH:mm:ssZ`` and a real calendar time; it is
    then used as a typed literal, never pasted into SQL text.
    """
    if isinstance(at, _dt.datetime):
        if at.tzinfo is None:
            raise ValueError("recovery point must carry a time zone")
        return at.astimezone(_dt.timezone.utc)
    if not isinstance(at, str) or not _POINT_RE.match(at):
        raise ValueError(f"recovery point must be yyyy-MM-ddTHH:mm:ssZ, got {at!r}")
    return _dt.datetime.strptime(at, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=_dt.timezone.utc)


def _at(at) -> Column:
    return F.lit(recovery_point(at))


def scope_buckets(df: DataFrame, include=(), exclude=(), prefixes=()) -> DataFrame:
    """Keep rows of chosen buckets; exclusion wins and an empty include means all.

    ``prefixes`` optionally limits the keys as well (a key is kept when it starts
    with any of them), for a partial recovery of a large bucket. Applied first,
    so the filters reach the scan (and prune partitions when the log is
    partitioned by bucket).
    """
    include, exclude, prefixes = list(include or ()), list(exclude or ()), list(prefixes or ())
    out = df
    if exclude:
        out = out.filter(~F.col("bucketname").isin(exclude))
    if include:
        out = out.filter(F.col("bucketname").isin(include))
    if prefixes:
        cond = F.col("key").startswith(prefixes[0])
        for prefix in prefixes[1:]:
            cond = cond | F.col("key").startswith(prefix)
        out = out.filter(cond)
    return out


def _rows_at_latest_second(log: DataFrame, at=None) -> DataFrame:
    """Every row at its object's greatest eventtime (not after ``at`` if given).

    Copies of a row are counted before the join and repeated after it. So a second that
    holds very many copies is one row in the join, whatever share of the log it is.
    """
    scoped = log if at is None else log.filter(F.col("eventtime") <= _at(at))
    counted = scoped.groupBy(*scoped.columns).agg(F.count(F.lit(1)).alias("_copies"))
    latest = scoped.groupBy(*OBJECT).agg(F.max("eventtime").alias("eventtime"))
    return (counted.join(latest, OBJECT + ["eventtime"], "left_semi")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*scoped.columns))


def needed_after(log: DataFrame, cutoff) -> DataFrame:
    """The log without rows that no recovery to ``cutoff`` or later needs.

    Kept are all rows after the cutoff and, for each object, those of its latest second at
    or before it, ties and repeats included. So states, plans and reports for any point from
    the cutoff on are the same as on the whole log.
    """
    return log.filter(F.col("eventtime") > _at(cutoff)).unionByName(_rows_at_latest_second(log, cutoff))


def scope_prefixes(log: DataFrame, scopes: Sequence[tuple[str, str]] | None) -> DataFrame:
    """Log rows in scope, with the longest ``prefix`` that their key starts with.

    ``scopes`` lists pairs of a bucket and a key prefix. Without it every row is in scope and
    the prefix is the key's first folder (up to its first ``/``, or empty). A list is a filter
    on each row, so the scan drops other buckets, and overlapping prefixes repeat no row.
    """
    if scopes is None:
        return log.withColumn("prefix", F.substring("key", F.lit(1), F.locate("/", F.col("key"))))
    by_bucket: dict[str, set[str]] = {}
    for bucket, prefix in scopes:
        by_bucket.setdefault(bucket, set()).add(prefix)
    prefix = F.lit(None).cast("string")
    for bucket, own in by_bucket.items():
        longest = F.array(*[F.lit(p) for p in sorted(own, key=len, reverse=True)])
        prefix = F.when(F.col("bucketname") == bucket,
                        F.get(F.filter(longest, lambda p: F.col("key").startswith(p)), F.lit(0))).otherwise(prefix)
    return log.filter(F.col("bucketname").isin(list(by_bucket))).withColumn("prefix", prefix).filter("prefix is not null")


def state_as_of(log: DataFrame, at) -> DataFrame:
    """Per object, every event at its latest eventtime <= T; ties and repeats kept."""
    return _rows_at_latest_second(log.select(*LOG_COLUMNS), at)


def current_state(log: DataFrame) -> DataFrame:
    """Per object, every event at its latest eventtime in the whole log."""
    return _rows_at_latest_second(log.select(*LOG_COLUMNS))


def _event_order() -> Column:
    """Total order of one object's events: time, sequencer, version (null lowest)."""
    return F.struct(
        F.col("eventtime").alias("t"),
        sequencer_order("sequencer").alias("seq"),
        F.col("version").isNotNull().alias("has_version"),
        F.col("version").alias("v"),
        F.col("eventname").alias("e"),
        F.col("sequencer").alias("s"),
    )


def _unpack(best: str) -> list[Column]:
    return [F.col(f"{best}.v").alias("version"), F.col(f"{best}.e").alias("eventname"),
            F.col(f"{best}.t").alias("eventtime"), F.col(f"{best}.s").alias("sequencer")]


def last_event(log: DataFrame, at=None) -> DataFrame:
    """Exactly one event per object: the greatest by time, sequencer, version.

    ``max`` over a struct is a partial aggregate, so a hot object is reduced in
    every task before the shuffle.
    """
    scoped = log if at is None else log.filter(F.col("eventtime") <= _at(at))
    best = scoped.groupBy(*OBJECT).agg(F.max(_event_order()).alias("b"))
    return best.select(*OBJECT, *_unpack("b"))


def _now_and_at(log: DataFrame, at) -> DataFrame:
    """One pass computing the last event overall and the last event at T."""
    t = _at(at)
    order = _event_order()
    return log.groupBy(*OBJECT).agg(
        F.max(order).alias("now"),
        F.max(F.when(F.col("eventtime") <= t, order)).alias("at"))


def delete_candidates(log: DataFrame, at) -> DataFrame:
    """Objects created after T that were absent or deleted at T."""
    t = _at(at)
    s = _now_and_at(log, at)
    keep = ((F.col("now.e") == CREATED) & (F.col("now.t") > t)
            & (F.col("at").isNull() | (F.col("at.e") == DELETED)))
    return s.filter(keep).select(*OBJECT)


def changes_since(log: DataFrame, at) -> DataFrame:
    """Per object: deleted since T, or newly created since T. Overwrites are silent."""
    t = _at(at)
    s = _now_and_at(log, at)
    status = (F.when((F.col("at.e") == CREATED) & (F.col("now.e") == DELETED) & (F.col("now.t") > t),
                     F.lit("DELETED_SINCE_SNAPSHOT"))
              .when((F.col("now.e") == CREATED) & (F.col("now.t") > t)
                    & (F.col("at").isNull() | (F.col("at.e") == DELETED)),
                    F.lit("NEWLY_CREATED_SINCE_SNAPSHOT")))
    return s.select(*OBJECT, status.alias("status")).filter(F.col("status").isNotNull())


def delete_candidates_by_history(log: DataFrame, at) -> DataFrame:
    """Broader delete report from each object's whole history.

    Objects with a delete at or before T and a create after T, plus objects with
    a create and no event at all at or before T. It lists objects that were live
    at T, so it is a report and never feeds :func:`recovery_plan`.
    """
    t = _at(at)
    before = F.col("eventtime") <= t
    flags = log.groupBy(*OBJECT).agg(
        F.max((F.col("eventname") == DELETED) & before).alias("deleted_before"),
        F.max((F.col("eventname") == CREATED) & ~before).alias("created_after"),
        F.max(F.col("eventname") == CREATED).alias("created"),
        F.max(before).alias("any_before"))
    keep = ((F.col("deleted_before") & F.col("created_after"))
            | (F.col("created") & ~F.col("any_before")))
    return flags.filter(keep).select(*OBJECT)


def _as_is(df: DataFrame) -> DataFrame:
    return df


def _states(ev: DataFrame, at, changed_only: bool = False, by_sequencer: bool = True,
            keep: Callable[[DataFrame], DataFrame] = _as_is) -> DataFrame:
    """Each object's rows at its latest second <= T (``side = 'at'``) and at its latest second
    overall (``side = 'now'``), without copies; ``by_sequencer`` reduces them to the highest.

    One partial aggregate finds an object's last row, and whether another one ties with it:
    of tied rows, one has the greatest hash and one the least. Nearly all objects are settled
    by that. Only for tied ones are the rows fetched from the log. With ``changed_only``,
    objects with no event after T are dropped. A job may pass ``keep`` to write the two
    intermediate tables; the join then knows that the tied objects are few.
    """
    version = version_text("version")
    mark = F.xxhash64(version, "eventname", *([] if by_sequencer else ["sequencer"]))
    order = [F.col("eventtime").alias("t"), *([sequencer_order("sequencer").alias("q")] if by_sequencer else [])]
    row = [version.alias("version"), F.col("eventname").alias("eventname"), F.col("sequencer").alias("sequencer")]
    first = F.struct(*order, mark.alias("h"), *row)
    last = F.struct(*order, F.bitwise_not(mark).alias("h"), *row)
    before = F.col("eventtime") <= _at(at)
    tops = keep(ev.groupBy(*OBJECT).agg(
        F.max(F.when(before, first)).alias("at_a"), F.max(F.when(before, last)).alias("at_b"),
        F.max(first).alias("now_a"), F.max(last).alias("now_b")))
    if changed_only:
        tops = tops.filter(F.col("now_a.t") > _at(at))
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}_a").alias("a"), F.col(f"{side}_b.h").alias("b"))
                      for side in ("at", "now")])
    tops = tops.select(*OBJECT, F.explode(sides).alias("s")).filter("s.a is not null").select(*OBJECT, "s.*")
    tied = F.col("a.h") != F.bitwise_not(F.col("b"))
    columns = [*OBJECT, "side", "version", "eventname", "sequencer", "eventtime"]
    settled = tops.filter(~tied).select(*OBJECT, "side", "a.version", "a.eventname", "a.sequencer", F.col("a.t").alias("eventtime"))
    seconds = keep(tops.filter(tied).select(*OBJECT, "side", F.col("a.t").alias("eventtime")))
    rows = ev.join(seconds, OBJECT + ["eventtime"]).withColumn("version", version)
    rows = _highest_sequencer(rows, OBJECT + ["side"]) if by_sequencer else rows.select(*columns).distinct()
    return settled.select(*columns).unionByName(rows.select(*columns))


def restore_candidates(log: DataFrame, at, keep: Callable[[DataFrame], DataFrame] = _as_is) -> DataFrame:
    """Versions live at T that are not among the object's current versions.

    The test is per object and version, so no other object's versions (and no
    null) can hide a row; a null version is the text ``null`` on both sides.
    """
    rows = _states(log.select(*LOG_COLUMNS), at, by_sequencer=False, keep=keep)
    is_at_live = (F.col("side") == "at") & (F.col("key") != "") & (F.col("eventname") != DELETED)
    flags = (rows.groupBy(*OBJECT, "version", "sequencer")
             .agg(F.max(is_at_live).alias("live_at"), F.max(F.col("side") == "now").alias("now_here")))
    in_now = F.max("now_here").over(Window.partitionBy(*OBJECT, "version"))
    return (flags.withColumn("_in_now", in_now)
            .filter(F.col("live_at") & ~F.col("_in_now"))
            .select("bucketname", "key", "version", "sequencer"))


def _highest_sequencer(rows: DataFrame, group_keys: list[str]) -> DataFrame:
    """Collapse rows to distinct (version, eventname) at the highest sequencer of
    each ``group_keys`` group; ``eventtime`` is carried along.

    Copies of an event collapse in the map-side partial aggregate. When the
    groups are whole objects (one second each), the grouping deliberately does
    not reuse the partitioning of the join that produced the rows, so adaptive
    execution may split a skewed join partition (a hot group of copies).
    """
    carried = [] if "eventtime" in group_keys else [F.max("eventtime").alias("eventtime")]
    collapsed = (rows.withColumn("version", version_text("version"))
                 .withColumn("_seq", sequencer_order("sequencer"))
                 .groupBy(*group_keys, "_seq", "version", "eventname")
                 .agg(F.max("sequencer").alias("sequencer"), *carried))
    top = F.max("_seq").over(Window.partitionBy(*group_keys))
    return collapsed.withColumn("_top", top).filter(F.col("_seq") == F.col("_top")).drop("_top", "_seq")


def resolve_by_sequencer(log: DataFrame, at, keep: Callable[[DataFrame], DataFrame] = _as_is) -> DataFrame:
    """State at T reduced to the rows at the highest sequencer, redeliveries collapsed."""
    upto = log.select(*LOG_COLUMNS).filter(F.col("eventtime") <= _at(at))
    return (_states(upto, at, keep=keep).filter(F.col("side") == "at")
            .select("bucketname", "key", "version", "eventname", "sequencer"))


def unsequenced_ties(log: DataFrame) -> DataFrame:
    """Every second of an object that no sequencer orders: its rows all lack one and
    hold more than one distinct (version, eventname). Returns those rows' object,
    ``eventtime``, version (null as ``null``) and event name. Work is grouped by
    object and second, so a hot object spreads over its seconds."""
    best = _highest_sequencer(log.select(*LOG_COLUMNS), OBJECT + ["eventtime"])
    n = F.count(F.lit(1)).over(Window.partitionBy(*OBJECT, "eventtime"))
    return (best.withColumn("_n", n)
            .filter((F.col("_n") > 1) & (F.coalesce(F.col("sequencer"), F.lit("")) == ""))
            .select(*OBJECT, "eventtime", "version", "eventname"))


def version_conflicts(log: DataFrame, at, keep: Callable[[DataFrame], DataFrame] = _as_is) -> DataFrame:
    """Objects whose resolved state at T still holds more than one event."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*OBJECT))
    return resolve_by_sequencer(log, at, keep).withColumn("_n", n).filter(F.col("_n") > 1).drop("_n")


def _recovery_rows(log: DataFrame, include=(), exclude=(), prefixes=()) -> DataFrame:
    return (scope_buckets(log, include, exclude, prefixes)
            .filter(F.col("key") != "")
            .select(*LOG_COLUMNS))


def recovery_states(log: DataFrame, at, include=(), exclude=(), prefixes=(),
                    keep: Callable[[DataFrame], DataFrame] = _as_is) -> DataFrame:
    """The two states recovery compares, for objects changed after T.

    Returns one row per distinct ``(version, eventname)`` at the highest sequencer
    of the object's latest second at or before T (``side = 'at'``) and of its
    latest second overall (``side = 'now'``). Objects with an empty key or no
    event after T are dropped.
    """
    return _states(_recovery_rows(log, include, exclude, prefixes), at, changed_only=True, keep=keep)


def plan_from_states(states: DataFrame, skip_deletes: bool = False) -> DataFrame:
    """Apply the recovery rules (see :func:`recovery_plan`) to :func:`recovery_states`."""
    is_at, is_now = F.col("side") == "at", F.col("side") == "now"
    per_version = (states.repartition(*OBJECT)
                   .groupBy(*OBJECT, "version")
                   .agg(F.count_if(is_at).alias("at_rows"),
                        F.max(F.when(is_at, F.col("eventname"))).alias("at_event"),
                        F.max(is_now).alias("in_now"),
                        F.max(is_now & (F.col("eventname") == CREATED)).alias("now_created")))
    per_object = per_version.groupBy(*OBJECT).agg(
        F.sum("at_rows").alias("at_rows"),
        F.max(F.when(F.col("at_rows") > 0, F.col("version"))).alias("at_version"),
        F.max("at_event").alias("at_event"),
        F.max((F.col("at_rows") > 0) & F.col("in_now")).alias("at_in_now"),
        F.max("now_created").alias("now_created"))

    action = (F.when(F.col("at_rows") > 1, F.lit("conflict"))
              .when((F.col("at_rows") == 1) & (F.col("at_event") != DELETED) & ~F.col("at_in_now"),
                    F.lit("restore"))
              .when(((F.col("at_rows") == 0) | (F.col("at_event") == DELETED)) & F.col("now_created"),
                    F.lit("delete")))
    plan = per_object.select(*OBJECT, action.alias("action"),
                             F.when(action == "restore", F.col("at_version")).alias("version"))
    plan = plan.filter(F.col("action").isNotNull())
    if skip_deletes:
        plan = plan.filter(F.col("action") != "delete")
    return plan


def conflicts_from_states(states: DataFrame) -> DataFrame:
    """Tied rows of the objects whose state at T is ambiguous, for the conflict report."""
    at_rows = states.filter(F.col("side") == "at")
    n = F.count(F.lit(1)).over(Window.partitionBy(*OBJECT))
    return (at_rows.withColumn("_n", n).filter(F.col("_n") > 1)
            .select("bucketname", "key", "version", "eventname", "sequencer"))


def recovery_plan(log: DataFrame, at, include=(), exclude=(), skip_deletes: bool = False,
                  prefixes=(), keep: Callable[[DataFrame], DataFrame] = _as_is) -> DataFrame:
    """Per object, the action that returns the buckets to T.

    Let A be the object's events at its latest second <= T and C those at its
    latest second overall, each reduced to the highest sequencer. First match:

    1. empty key, or no event after T: no row;
    2. A holds more than one distinct (version, eventname): ``conflict``;
    3. A is not ``Object Deleted`` and its version is not in C: ``restore`` it;
    4. A is empty or ``Object Deleted`` and C holds ``Object Created``: ``delete``;
    5. otherwise no row.

    Any event name other than create and delete counts as live for restore but
    never triggers a delete. Returns ``bucketname, key, action, version``.
    """
    return plan_from_states(recovery_states(log, at, include, exclude, prefixes, keep), skip_deletes)


def recovery_action_summary(plan: DataFrame) -> DataFrame:
    """Number of planned objects per bucket and action."""
    return plan.groupBy("bucketname", "action").agg(F.count(F.lit(1)).alias("objects"))
