"""Version listings: latest versions, key lists for repair, backfill and undelete.

Listing keys are percent-encoded; every operator decodes them with
:func:`stratalog.functions.percent_decode` before comparing, and compares objects
``(bucketname, key)`` exactly, never by prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalog.functions import percent_decode, sequencer_order, version_text
from stratalog.operators.recovery import CREATED, DELETED, OBJECT


def decode_keys(df: DataFrame) -> DataFrame:
    """Replace the percent-encoded ``key`` column by its decoded text."""
    return df.withColumn("key", percent_decode("key"))


def distinct_object_keys(keys: DataFrame) -> DataFrame:
    """Decode a key list, drop rows with a null or empty bucket or key, deduplicate."""
    decoded = keys.select("bucketname", percent_decode("key").alias("key"))
    return (decoded.filter(F.col("bucketname").isNotNull() & (F.col("bucketname") != "")
                           & F.col("key").isNotNull() & (F.col("key") != ""))
            .distinct())


def _listing_order() -> Column:
    """The greatest of an object's listing rows is its latest version."""
    return F.struct(F.coalesce(F.col("is_latest"), F.lit(False)).alias("l"),
                    F.col("last_modified").alias("t"), F.col("version").alias("v"),
                    F.col("is_delete_marker").alias("m"))


def latest_version(versions: DataFrame, objects: DataFrame | None = None) -> DataFrame:
    """Per object, its latest version or delete marker.

    The row flagged ``is_latest`` wins; without one (or among several) the row
    with the greatest ``last_modified`` wins, ties by the greatest version text.
    With ``objects`` only exactly matching objects are returned. A max over a
    struct is a partial aggregate, so hot objects are reduced in each task.
    """
    listing = decode_keys(versions)
    if objects is not None:
        listing = listing.join(objects.select(*OBJECT).distinct(), OBJECT, "left_semi")
    best = listing.groupBy(*OBJECT).agg(F.max(_listing_order()).alias("b"))
    return best.select(*OBJECT, F.col("b.v").alias("version"),
                       F.col("b.m").alias("is_delete_marker"), F.col("b.t").alias("last_modified"))


def backfill_events(objects: DataFrame, versions: DataFrame, source_ip: str | None = None) -> DataFrame:
    """One synthetic log event per requested object from its latest listed version.

    Time is cut to whole seconds, a marker becomes ``Object Deleted`` and any
    other version ``Object Created``; there is no sequencer. Objects without
    listing rows give no event.
    """
    latest = latest_version(versions).join(objects.select(*OBJECT).distinct(), OBJECT, "left_semi")
    return latest.select(
        *OBJECT, "version",
        F.when(F.col("is_delete_marker"), F.lit(DELETED)).otherwise(F.lit(CREATED)).alias("eventname"),
        F.date_trunc("second", F.col("last_modified")).alias("eventtime"),
        F.lit(source_ip).cast("string").alias("sourceipaddress"))


def settle_ties(ties: DataFrame, versions: DataFrame, source_ip: str | None = None) -> DataFrame:
    """One event for each tied second, from those of its versions that are still listed.

    ``ties`` has ``eventtime`` and ``version`` for every tied row of an object. Among the
    listed ones the latest wins, as in :func:`latest_version`; it gets the tied second, so
    the object's history keeps an event there. A second none of whose versions is listed
    gives no event.
    """
    listing = decode_keys(versions).withColumn("version", F.coalesce("version", F.lit("null")))
    tied = ties.select(*OBJECT, "version", "eventtime").distinct()
    best = listing.join(tied, OBJECT + ["version"]).groupBy(*OBJECT, "eventtime").agg(F.max(_listing_order()).alias("b"))
    return best.select(
        *OBJECT, F.col("b.v").alias("version"),
        F.when(F.col("b.m"), F.lit(DELETED)).otherwise(F.lit(CREATED)).alias("eventname"), "eventtime",
        F.lit(source_ip).cast("string").alias("sourceipaddress"))


def keys_without_versions(objects: DataFrame, versions: DataFrame) -> DataFrame:
    """Requested objects that have no listing row (reported by the repair job)."""
    listed = decode_keys(versions).select(*OBJECT).distinct()
    return objects.select(*OBJECT).join(listed, OBJECT, "left_anti")


def logged_objects(log: DataFrame) -> DataFrame:
    """Distinct objects of the log; the dedup runs map-side, so a hot object is one row per task."""
    return log.select(*OBJECT).distinct()


def log_coverage_gaps(versions: DataFrame, log: DataFrame) -> DataFrame:
    """Listed objects that never appear in the change log, with listing counts."""
    listed = (decode_keys(versions).groupBy(*OBJECT)
              .agg(F.count(F.lit(1)).alias("versions"), F.max("last_modified").alias("latest_modified")))
    return listed.join(logged_objects(log), OBJECT, "left_anti")


def seed_log_from_listing(versions: DataFrame, log: DataFrame) -> DataFrame:
    """Seed events for listed objects that predate the log (no log row at all).

    Each gets one event from its latest version, as :func:`backfill_events`
    builds them, so recovery does not take those objects for new ones.
    """
    missing = decode_keys(versions).select(*OBJECT).distinct().join(logged_objects(log), OBJECT, "left_anti")
    latest = latest_version(versions)
    seeds = latest.join(missing, OBJECT, "left_semi")
    return seeds.select(
        *OBJECT, "version",
        F.when(F.col("is_delete_marker"), F.lit(DELETED)).otherwise(F.lit(CREATED)).alias("eventname"),
        F.date_trunc("second", F.col("last_modified")).alias("eventtime"),
        F.lit(None).cast("string").alias("sourceipaddress"))


def enabled_buckets(buckets: DataFrame) -> DataFrame:
    """Names of buckets whose versioning status is exactly ``Enabled``."""
    return buckets.filter(F.col("versioning_status") == "Enabled").select(F.col("name").alias("bucketname"))


def undelete_plan(versions: DataFrame, buckets: DataFrame, latest_only: bool = False) -> DataFrame:
    """Delete markers to remove so that deleted objects reappear.

    Every marker (current or not) in buckets with versioning ``Enabled``; with
    ``latest_only`` only markers that are their object's latest version. Buckets
    missing from ``buckets`` are skipped. Distinct rows.
    """
    markers = decode_keys(versions.filter(F.col("is_delete_marker")))
    markers = markers.join(enabled_buckets(buckets), "bucketname", "left_semi")
    if latest_only:
        latest = latest_version(versions).filter(F.col("is_delete_marker"))
        markers = markers.join(latest.select(*OBJECT, "version"), OBJECT + ["version"], "left_semi")
    return markers.select("bucketname", "key", "version", "last_modified").distinct()


def undelete_summary(plan: DataFrame) -> DataFrame:
    """Per bucket: markers in the undelete plan and distinct objects they cover."""
    return plan.groupBy("bucketname").agg(F.count(F.lit(1)).alias("markers"),
                                          F.count_distinct("key").alias("objects"))


#: Lengths of the pieces by which names are looked up in keys.
PIECE_LENGTHS = (1, 2, 3, 4, 6, 8, 12, 16)


def latest_control(dbs: DataFrame) -> DataFrame:
    """``db_name, db_host`` of each name's last row by ``position``."""
    last = F.max(F.struct(F.col("position").alias("p"), F.col("db_host").alias("h")))
    return dbs.groupBy("db_name").agg(last.alias("_l")).select("db_name", F.col("_l.h").alias("db_host"))


def names_in_keys(keys: DataFrame, control: DataFrame) -> DataFrame:
    """Rows of ``keys`` whose ``key`` names a database and its host, with ``db_name, db_host`` added.

    A key matches when it contains the name and the host with every ``.`` replaced by ``_``
    (case-sensitive). An empty name or host is in every key, a null one in none.

    Every database is looked up by one piece of its name or host: the one that fewest others
    have. Keys are cut into pieces of the lengths in use and joined by them, so the work
    follows the number of keys, not keys times databases, and only what is found is searched
    for the whole name and host. A short list is sent to the keys, which then aren't shuffled.
    """
    control = (control.withColumn("_host", F.replace("db_host", F.lit("."), F.lit("_")))
               .filter(F.col("db_name").isNotNull() & F.col("_host").isNotNull()))
    named = control.filter((F.col("db_name") != "") | (F.col("_host") != ""))
    longest = F.greatest(F.length("db_name"), F.length("_host"))
    size = F.array_max(F.filter(F.array(*map(F.lit, PIECE_LENGTHS)), lambda n: n <= longest))
    pieces = (named.withColumn("_size", size).withColumn("_text", F.explode(F.array("db_name", "_host")))
              .filter(F.length("_text") >= F.col("_size"))
              .select("db_name", "db_host", "_host", "_size", F.explode(_pieces("_text", F.col("_size"))).alias("_piece")))
    shared_by = F.count(F.lit(1)).over(Window.partitionBy("_piece"))
    index = (pieces.withColumn("_n", shared_by).groupBy("db_name", "db_host", "_host")
             .agg(F.min(F.struct("_n", "_piece")).alias("_p")).select("db_name", "db_host", "_host", "_p._piece"))
    # One row: the lengths in use, and whether a database has neither name nor host (names are unique).
    used = control.agg(F.collect_set(F.when(longest > 0, size)).alias("sizes"), F.max(longest == 0).alias("unnamed")).first()
    cut = F.flatten(F.array(*[_pieces("key", F.lit(n)) for n in sorted(used["sizes"])], F.array().cast("array<string>")))
    found = (keys.withColumn("_piece", F.explode(cut)).join(index, "_piece")
             .filter(F.col("key").contains(F.col("db_name")) & F.col("key").contains(F.col("_host"))))
    columns = [*keys.columns, "db_name", "db_host"]
    found = found.select(*columns)
    if used["unnamed"]:
        found = found.unionByName(keys.withColumn("db_name", F.lit("")).withColumn("db_host", F.lit("")))
    return found.distinct()


def _pieces(text: str, size: Column) -> Column:
    """All pieces of ``size`` characters of a text, none if it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.when(F.length(text) >= size, F.transform(starts, lambda i: F.substring(F.col(text), i, size))).otherwise(
        F.array().cast("array<string>"))


def match_backup_keys(versions: DataFrame, dbs: DataFrame) -> DataFrame:
    """Listing objects whose decoded key names a database and its host (see :func:`names_in_keys`).

    ``dbs`` holds ``db_name, db_host`` and a ``position`` giving list order; a
    repeated name keeps its last row.
    """
    return names_in_keys(decode_keys(versions).select(*OBJECT).distinct(), latest_control(dbs))


def database_restore_plan(dumps: DataFrame, dbs: DataFrame) -> DataFrame:
    """The newest dump of every database of a control list, or that it has none.

    ``dumps`` has ``key, size, last_modified``; only keys that end in ``.tar.gz`` are dumps.
    A dump belongs to the longest database name that its key holds together with the
    database's host, so a dump of ``orders_old`` is none of ``orders``. Ties of the newest
    go to the greatest key. Returns ``db_name, db_host, status, dumps, dump_key, size,
    last_modified``.
    """
    control = latest_control(dbs)
    found = names_in_keys(dumps.filter(F.col("key").endswith(".tar.gz")).select("key", "size", "last_modified"), control)
    longest = F.max(F.length("db_name")).over(Window.partitionBy("key"))
    own = found.withColumn("_longest", longest).filter(F.length("db_name") == F.col("_longest"))
    newest = own.groupBy("db_name").agg(F.count(F.lit(1)).alias("dumps"), F.max(F.struct("last_modified", "key", "size")).alias("_d"))
    return control.join(newest, "db_name", "left").select(
        "db_name", "db_host", F.when(F.col("_d").isNull(), "no_dump").otherwise("ok").alias("status"),
        F.coalesce("dumps", F.lit(0)).alias("dumps"), F.col("_d.key").alias("dump_key"), "_d.size", "_d.last_modified")


def log_listing_reconciliation(log: DataFrame, versions: DataFrame) -> DataFrame:
    """Objects whose current version differs between the change log and the version listing.

    The log's version is that of the object's last creation or deletion (by time, sequencer,
    version text, a deletion last), the listing's that of :func:`latest_version`; a deleted
    or unknown object has none. Both sides are reduced to one row an object before they meet.
    """
    last = F.max(F.struct("eventtime", sequencer_order("sequencer").alias("q"), version_text("version").alias("v"),
                          (F.col("eventname") == DELETED).alias("d")))
    logged = (log.filter(F.col("eventname").isin(CREATED, DELETED)).groupBy(*OBJECT).agg(last.alias("e"))
              .select(*OBJECT, F.when(~F.col("e.d"), F.col("e.v")).alias("log_version")))
    listed = latest_version(versions).select(*OBJECT, F.when(~F.col("is_delete_marker"), F.col("version")).alias("listing_version"))
    status = (F.when(F.col("listing_version").isNull(), "only_in_log").when(F.col("log_version").isNull(), "only_in_listing")
              .otherwise("other_version"))
    return (logged.join(listed, OBJECT, "full").filter(~F.col("log_version").eqNullSafe(F.col("listing_version")))
            .select(*OBJECT, "log_version", "listing_version", status.alias("status")))


def missed_events(versions: DataFrame, log: DataFrame) -> DataFrame:
    """An event for every listed version or delete marker that the log has no event for.

    Each listing row stands for a creation or deletion of its version. The version ``null``
    of unversioned buckets is used again and again, so there the second must agree as well.
    The search is keyed on object and version, so an object with very many versions spreads
    over many tasks. With these events added to the log nothing is missing any more.
    """
    time = F.when(F.col("version") == "null", F.unix_micros("eventtime")).otherwise(F.lit(-(2**63)))
    change = [*OBJECT, "version", "eventname"]
    listed = decode_keys(versions).select(
        *OBJECT, version_text("version").alias("version"),
        F.when(F.col("is_delete_marker"), DELETED).otherwise(CREATED).alias("eventname"),
        F.date_trunc("second", "last_modified").alias("eventtime")).distinct()
    logged = log.select(*OBJECT, version_text("version").alias("version"), "eventname", "eventtime")
    logged = logged.filter(F.col("eventname").isin(CREATED, DELETED)).select(*change, time.alias("_time")).distinct()
    return (listed.withColumn("_time", time).join(logged, [*change, "_time"], "left_anti")
            .select(*change, "eventtime", F.lit(None).cast("string").alias("sourceipaddress")))


def noncurrent_version_storage(versions: DataFrame) -> DataFrame:
    """Noncurrent versions and their bytes per bucket and storage class.

    A version is noncurrent when it is not its object's latest version (latest
    version rules); delete markers hold no bytes and are not counted. Exact
    repeated listing rows count once. The anti-join is keyed on object and
    version, so an object with very many versions spreads over many tasks.
    """
    rows = decode_keys(versions.filter(~F.col("is_delete_marker"))).distinct()
    current = latest_version(versions).select(*OBJECT, "version")
    noncurrent = rows.join(current, OBJECT + ["version"], "left_anti")
    return noncurrent.groupBy("bucketname", "storage_class").agg(
        F.count(F.lit(1)).alias("noncurrent_versions"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("noncurrent_bytes"))


def expired_delete_markers(versions: DataFrame) -> DataFrame:
    """Objects whose listing holds only delete markers: nothing is left to restore,
    so the markers can be removed outright. Repeated rows of a marker count once."""
    per_object = decode_keys(versions).groupBy(*OBJECT).agg(
        F.count_if(~F.col("is_delete_marker")).alias("_versions"),
        F.count_distinct(F.coalesce("version", F.lit("null"))).alias("markers"),
        F.max("last_modified").alias("latest_modified"))
    return per_object.filter(F.col("_versions") == 0).select(*OBJECT, "markers", "latest_modified")


def object_size_history(versions: DataFrame, log: DataFrame) -> DataFrame:
    """Live objects and their bytes per bucket and UTC day, from the listing and the log.

    Creations and deletions in the log and the listing's rows, at their time of change, make
    up each object's history. An object is live on a day if its last change before midnight
    is a creation; of changes in one second the last is the one with the highest sequencer,
    then the greatest version, then a deletion. Its size is the listed one of that version
    and second; without one it counts in ``unsized_objects`` and adds no bytes.

    Changes are first reduced to one an object and day, so a much changed object is small
    before its days are put in order. A day's totals are running sums of what changed, and
    every day has a row, from the bucket's first change to the last one anywhere.
    """
    second = lambda column: F.date_trunc("second", F.col(column)).alias("t")
    text = F.coalesce("version", F.lit("null")).alias("version")
    listed = decode_keys(versions).select(
        *OBJECT, text, second("last_modified"), F.coalesce("is_delete_marker", F.lit(False)).alias("deleted"), "size",
        F.lit(None).cast("string").alias("sequencer"))
    logged = log.filter(F.col("eventname").isin(CREATED, DELETED)).select(
        *OBJECT, text, second("eventtime"), (F.col("eventname") == DELETED).alias("deleted"),
        F.lit(None).cast("bigint").alias("size"), "sequencer")
    changes = (listed.unionByName(logged).groupBy(*OBJECT, "version", "t", "deleted")
               .agg(F.max(sequencer_order("sequencer")).alias("seq"), F.max("size").alias("size")))
    last = F.max(F.struct("t", "seq", "version", "deleted", "size"))
    daily = changes.groupBy(*OBJECT, F.to_date("t").alias("day")).agg(last.alias("s"))
    live = (~F.col("s.deleted")).cast("bigint")
    daily = daily.select(*OBJECT, "day", live.alias("live_objects"),
                         (live * F.coalesce("s.size", F.lit(0))).alias("live_bytes"),
                         (live * F.col("s.size").isNull().cast("bigint")).alias("unsized_objects"))
    totals = ["live_objects", "live_bytes", "unsized_objects"]
    before = Window.partitionBy(*OBJECT).orderBy("day")
    moved = (daily.select("bucketname", "day", *[(F.col(c) - F.lag(c, 1, 0).over(before)).alias(c) for c in totals])
             .groupBy("bucketname", "day").agg(*[F.sum(c).alias(c) for c in totals]))
    spans = (moved.groupBy("bucketname").agg(F.min("day").alias("first"), F.max("day").alias("last"))
             .withColumn("end", F.max("last").over(Window.partitionBy(F.lit(0)))))
    days = spans.select("bucketname", F.explode(F.sequence("first", "end")).alias("day"))
    so_far = Window.partitionBy("bucketname").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(moved, ["bucketname", "day"], "left").select(
        "bucketname", "day", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).cast("bigint").alias(c) for c in totals])
