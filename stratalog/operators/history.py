"""Histories out of the change log: validity of versions, bursts of deletions, undoing one
client's changes, and what a recovery to each hour would do.

An object is ``(bucketname, key)``, compared exactly. One object, or one source address,
may hold a large share of the log, so rows are first combined to one a second or an hour,
and what follows works day by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalog.functions import sequencer_order, version_text
from stratalog.operators.recovery import CREATED, DELETED, OBJECT, recovery_point, resolve_by_sequencer


def _changes(log: DataFrame) -> DataFrame:
    """Creations and deletions only; other notifications change no object."""
    return log.filter(F.col("eventname").isin(CREATED, DELETED))


def _change_order() -> Column:
    """Total order of an object's changes: time, sequencer, version text, a deletion after a creation."""
    return F.struct(F.col("eventtime").alias("t"), sequencer_order("sequencer").alias("seq"),
                    version_text("version").alias("version"), (F.col("eventname") == DELETED).alias("deleted"))


def object_version_history(log: DataFrame) -> DataFrame:
    """When each version was its object's current one: ``valid_from`` (inclusive) to ``valid_to``.

    Of an object's changes in one second only the last counts. A version ends with the next
    change, by ``overwrite`` or ``delete``; the current one has no end. Changes are put in
    order within each object and day, and a day's last one looks up the object's next day,
    so a much changed object spreads over its days.
    """
    last = _changes(log).groupBy(*OBJECT, "eventtime").agg(F.max(_change_order()).alias("c"))
    seconds = last.select(*OBJECT, F.to_date("eventtime").alias("day"), F.struct("c.t", "c.deleted", "c.version").alias("c"))
    days = seconds.groupBy(*OBJECT, "day").agg(F.min("c").alias("first"))
    days = days.select(*OBJECT, "day", F.lead("first").over(Window.partitionBy(*OBJECT).orderBy("day")).alias("later"))
    within = Window.partitionBy(*OBJECT, "day").orderBy("c.t")
    following = F.coalesce(F.lead("c").over(within), "later")
    ended = F.when(F.col("next.deleted"), "delete").when(F.col("next").isNotNull(), "overwrite")
    return (seconds.join(days, [*OBJECT, "day"]).withColumn("next", following).filter(~F.col("c.deleted"))
            .select(*OBJECT, "c.version", F.col("c.t").alias("valid_from"), F.col("next.t").alias("valid_to"),
                    ended.alias("ended_by")))


def deletion_bursts(log: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Runs of deletions by one source address, none more than ``gap_seconds`` after the one before it.

    Redeliveries count once; a missing address is one of its own. Runs are found in one row
    a second and first within each day, then joined across days, so an address with a large
    share of all deletions is not put in order as a whole.
    """
    deletions = (log.filter(F.col("eventname") == DELETED)
                 .select(F.struct("sourceipaddress").alias("source"), *OBJECT, "version", "eventtime", "sequencer").distinct())
    late = lambda before, now: before.isNull() | (F.unix_micros(now) - F.unix_micros(before) > gap_seconds * 1_000_000)
    day = Window.partitionBy("source", "day").orderBy("eventtime")
    seconds = deletions.select("source", "eventtime", F.to_date("eventtime").alias("day")).distinct()
    runs = (seconds.withColumn("before", F.lag("eventtime").over(day))
            .withColumn("run", F.max(F.when(late(F.col("before"), F.col("eventtime")), F.col("eventtime"))).over(day))
            .select("source", "eventtime", "run"))
    by_run = Window.partitionBy("source").orderBy("run")
    bursts = (runs.groupBy("source", "run").agg(F.max("eventtime").alias("end"))
              .withColumn("before", F.lag("end").over(by_run))
              .withColumn("started_at", F.max(F.when(late(F.col("before"), F.col("run")), F.col("run"))).over(by_run))
              .select("source", "run", "started_at"))
    placed = deletions.join(runs, ["source", "eventtime"]).join(bursts, ["source", "run"])
    # Objects are counted in two steps, so that no task holds all objects of a burst.
    objects = placed.groupBy("source", "started_at", *OBJECT).agg(F.count(F.lit(1)).alias("n"), F.max("eventtime").alias("end"))
    buckets = objects.groupBy("source", "started_at", "bucketname").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("objects"), F.max("end").alias("end"))
    return buckets.groupBy("source", "started_at").agg(
        F.max("end").alias("ended_at"), F.sum("n").alias("deletions"), F.sum("objects").alias("objects"),
        F.count(F.lit(1)).alias("buckets")).select("source.sourceipaddress", "started_at", "ended_at", "deletions", "objects", "buckets")


def undo_source_changes(log: DataFrame, since: str, sources: Sequence[str] = (), source_prefix: str | None = None) -> DataFrame:
    """Per object, the action that undoes changes of given source addresses and keeps everyone else's.

    Changes at or after ``since`` from an address in ``sources``, or one that starts with
    ``source_prefix``, are suspect. An object whose last changes are suspect goes back to its
    last other one: ``restore`` that version; ``lost`` if a suspect change replaced or removed
    the version itself (unversioned buckets); ``delete`` the object if it was absent before
    and is live now. Returns ``bucketname, key, action, version``.
    """
    address = F.col("sourceipaddress")
    named = address.isin(list(sources)) if source_prefix is None else address.isin(list(sources)) | address.startswith(source_prefix)
    suspect = F.coalesce(named, F.lit(False)) & (F.col("eventtime") >= F.lit(recovery_point(since)))
    changes = _changes(log).filter(F.col("key") != "").select(*OBJECT, _change_order().alias("c"), suspect.alias("suspect"))
    states = changes.groupBy(*OBJECT).agg(F.max("c").alias("now"), F.max(F.when(~F.col("suspect"), F.col("c"))).alias("good"))
    states = states.filter(F.col("good").isNull() | (F.col("now") > F.col("good")))
    # Where a suspect change touched a version last: one row a version, combined before the shuffle.
    touched = (changes.filter("suspect").groupBy(*OBJECT, F.col("c.version").alias("version")).agg(F.max("c").alias("touched")))
    live = F.col("good").isNotNull() & ~F.col("good.deleted")
    action = (F.when(live & F.coalesce(F.col("touched") > F.col("good"), F.lit(False)), "lost").when(live, "restore")
              .when(~F.col("now.deleted"), "delete"))
    return (states.withColumn("version", F.col("good.version")).join(touched, [*OBJECT, "version"], "left")
            .select(*OBJECT, action.alias("action"), F.when(action == "restore", F.col("version")).alias("version"))
            .filter(F.col("action").isNotNull()))


def recovery_impact_timeline(log: DataFrame) -> DataFrame:
    """For every full hour that the log covers, the objects a recovery to it would restore, delete or leave in conflict.

    The rules are those of :func:`stratalog.operators.recovery.recovery_plan`. The state of an
    object at an hour is that of its last second before, so events are combined to one row an
    object and hour. Each such state holds until the object's next one: it counts from its own
    hour on, and is taken off again at the next. Sums over the hours give all counts in one
    pass, whatever the number of hours.
    """
    hour = F.date_trunc("hour", "eventtime")
    ceiling = F.when(hour < F.col("eventtime"), hour + F.expr("interval 1 hour")).otherwise(hour)
    version, one_hour = version_text("version"), F.expr("interval 1 hour")
    # Rows tie if the greatest and the least hash of the top ones differ.
    mark = F.xxhash64(version, "eventname")
    order = [F.col("eventtime").alias("t"), sequencer_order("sequencer").alias("q")]
    first = F.struct(*order, mark.alias("h"), version.alias("version"), F.col("eventname").alias("eventname"))
    states = (log.filter(F.col("key") != "").groupBy(*OBJECT, ceiling.alias("hour"))
              .agg(F.max(first).alias("a"), F.max(F.struct(*order, F.bitwise_not(mark).alias("h"))).alias("b")))
    states = states.select(*OBJECT, "hour", (F.col("a.h") != F.bitwise_not(F.col("b.h"))).alias("tied"), "a.version", "a.eventname")
    covered = log.agg(F.unix_seconds(F.min(ceiling)).alias("first"), F.unix_seconds(F.max(hour)).alias("last")).first()
    start, end = (F.timestamp_seconds(F.lit(covered[side]).cast("long")) for side in ("first", "last"))
    # Before its first event an object is absent.
    absent = states.select(*OBJECT, (start - one_hour).alias("hour"), F.lit(False).alias("tied"),
                           F.lit(None).cast("string").alias("version"), F.lit(DELETED).alias("eventname")).distinct()
    held = (states.unionByName(absent)
            .withColumn("until", F.lead("hour").over(Window.partitionBy(*OBJECT).orderBy("hour"))).filter("until is not null"))
    current = resolve_by_sequencer(log.filter(F.col("key") != ""), "9999-12-31T23:59:59Z")
    now = current.select(*OBJECT, "version").distinct().withColumn("is_current", F.lit(True))
    live = current.groupBy(*OBJECT).agg(F.max(F.col("eventname") == CREATED).alias("live"))
    deleted = F.col("eventname") == DELETED
    action = (F.when(F.col("tied"), "conflicts").when(~deleted & F.col("is_current").isNull(), "restores")
              .when(deleted & F.col("live"), "deletes"))
    steps = (held.join(now, [*OBJECT, "version"], "left").join(live, OBJECT).withColumn("action", action)
             .filter(F.col("action").isNotNull())
             .select("action", F.explode(F.array(F.struct(F.col("hour"), F.lit(1).alias("n")),
                                                 F.struct(F.col("until").alias("hour"), F.lit(-1).alias("n")))).alias("s")))
    counts = ["restores", "deletes", "conflicts"]
    hours = log.sparkSession.range(1).filter(start <= end).select(F.explode(F.sequence(start, end, one_hour)).alias("hour"))
    # One row an hour from here on; the hour before the first one starts the sums.
    moved = (steps.groupBy(F.greatest("s.hour", start).alias("hour"))
             .agg(*[F.sum(F.when(F.col("action") == c, F.col("s.n")).otherwise(0)).alias(c) for c in counts]))
    so_far = Window.partitionBy(F.lit(0)).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.join(moved, "hour", "left").select(
        F.col("hour").alias("recovery_time"), *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in counts])
