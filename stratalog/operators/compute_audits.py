"""Audits of disk snapshots and volumes: lineage, orphans, unused volumes,
gp2-to-gp3 migration and snapshot ancestry. Existence always comes from a join
against the listings; a missing row means the resource does not exist.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.operators.inventory import unique_resources
from stratalog.session import new_output_dir

# Description left by image creation: instance in the parentheses, then the image.
# Any line may match; (?d) makes only "\n" end a line, (?m) anchors ^ per line.
LINEAGE_PATTERN = r"(?md)^Created by CreateImage\((.*?)\) for (ami-[^ \n]*)"


def _existing_ids(inventory: DataFrame, resource_type: str, name: str, scope=()) -> DataFrame:
    return (unique_resources(inventory, [resource_type]).select(F.col("resource_id").alias(name), *scope)
            .distinct().withColumn(f"_{name}_found", F.lit(True)))


def _join_key(name: str, row_id: str):
    """``_<name>``: the id to look up; a row that names none gets a key of its own,
    so that such rows spread over all tasks of a join."""
    return F.when(F.col(name) != "", F.col(name)).otherwise(F.concat(F.lit("\0"), row_id)).alias(f"_{name}")


def snapshot_lineage(snapshots: DataFrame, volumes: DataFrame, inventory: DataFrame, scope=()) -> DataFrame:
    """Per snapshot: instance and image named in its description, and what still exists.

    ``volume_exists`` is false when the snapshot names no volume; ``instance_exists``
    and ``image_exists`` are null when the description names none. ``scope``
    (for example ``("account_id", "region")``) adds columns every existence
    lookup must also match, for listings that span accounts and regions; the
    scope columns then lead the output.
    """
    scope = list(scope)
    desc = F.coalesce(F.col("description"), F.lit(""))
    snaps = snapshots.select(
        *scope, "snapshot_id", "description", "start_time",
        F.concat(F.col("size_gb").cast("string"), F.lit("gb")).alias("size"), "volume_id",
        F.regexp_extract(desc, LINEAGE_PATTERN, 1).alias("instance_id"),
        F.regexp_extract(desc, LINEAGE_PATTERN, 2).alias("image_id"))
    vols = volumes.select("volume_id", *scope).distinct().withColumn("_vol_found", F.lit(True))
    out = (snaps.join(vols, ["volume_id", *scope], "left")
           .select("*", _join_key("instance_id", "snapshot_id"), _join_key("image_id", "snapshot_id"))
           .join(_existing_ids(inventory, "instance", "_instance_id", scope), ["_instance_id", *scope], "left")
           .join(_existing_ids(inventory, "image", "_image_id", scope), ["_image_id", *scope], "left"))

    def exists(col: str, found: str):
        return F.when(F.col(col) == "", F.lit(None).cast("boolean")).otherwise(F.coalesce(F.col(found), F.lit(False)))

    return out.select(
        *scope, "snapshot_id", "description", "start_time", "size", "volume_id",
        F.coalesce(F.col("_vol_found"), F.lit(False)).alias("volume_exists"),
        "instance_id", exists("instance_id", "__instance_id_found").alias("instance_exists"),
        "image_id", exists("image_id", "__image_id_found").alias("image_exists"))


def orphan_flag(lineage: DataFrame):
    """True for snapshots whose image is gone or never named and that are not backups or copies."""
    desc = F.lower(F.coalesce(F.col("description"), F.lit("")))
    return (~F.coalesce(F.col("image_exists"), F.lit(False))
            & ~desc.contains("backup") & ~desc.contains("copied"))


def orphan_snapshots(lineage: DataFrame, scope=()) -> DataFrame:
    """Snapshots that are orphan candidates (volume and instance are not considered)."""
    return lineage.filter(orphan_flag(lineage)).select(*scope, "snapshot_id", "description", "image_id", "size")


def snapshot_cleanup_report(lineage: DataFrame, scope=()) -> DataFrame:
    """Lineage of every snapshot with an ``orphan`` flag; nothing is deleted."""
    return lineage.select(*scope, "snapshot_id", "volume_exists", "instance_id", "instance_exists",
                          "image_id", "image_exists", orphan_flag(lineage).alias("orphan"))


def unused_volumes(volumes: DataFrame, snapshots: DataFrame, scope=()) -> DataFrame:
    """``available`` volumes with sorted ``key=value`` tags and whether their source is gone.

    ``reason`` is ``no_snapshot`` (none recorded), ``snapshot_missing`` (not in the
    listing) or null; ``candidate`` is true when there is a reason. ``scope``
    columns must also match for a snapshot to count as existing.
    """
    scope = list(scope)
    tags = F.array_sort(F.array_distinct(F.transform(
        F.coalesce(F.col("tags"), F.array().cast("array<struct<key:string,value:string>>")),
        lambda t: F.concat(t["key"], F.lit("="), t["value"]))))
    snaps = (snapshots.select(F.col("snapshot_id").alias("_snapshot_id"), *scope).distinct()
             .withColumn("_snap_found", F.lit(True)))
    vols = (volumes.filter(F.col("state") == "available").select("*", _join_key("snapshot_id", "volume_id"))
            .join(snaps, ["_snapshot_id", *scope], "left"))
    reason = (F.when(F.col("snapshot_id").isNull() | (F.col("snapshot_id") == ""), F.lit("no_snapshot"))
              .when(F.col("_snap_found").isNull(), F.lit("snapshot_missing")))
    return vols.select(*scope, "volume_id", "size_gb", "create_time", "snapshot_id", tags.alias("tags"),
                       reason.alias("reason"), reason.isNotNull().alias("candidate"))


def instance_environments(inventory: DataFrame, scope=()) -> DataFrame:
    """Instance id to its lower-cased ``Environment`` tag (the first if repeated)."""
    env = F.lower(F.get(F.filter(F.col("tags"), lambda t: t["key"] == "Environment"), 0)["value"])
    inst = unique_resources(inventory, ["instance"]).select(
        *scope, F.col("resource_id").alias("instance_id"), env.alias("environment"))
    # one row per instance id even if several ARNs carry it
    return inst.groupBy(*scope, "instance_id").agg(F.min("environment").alias("environment"))


def volume_migration_plan(volumes: DataFrame, inventory: DataFrame, env: str = "all", scope=()) -> DataFrame:
    """One row per attachment of each gp2 volume, for one environment or ``all``.

    IOPS carry over only from 3000 up (a numeric comparison); otherwise null.
    ``scope`` columns must also match between a volume and its instance.
    """
    scope = list(scope)
    att = (volumes.filter(F.col("volume_type") == "gp2")
           .select(*scope, "volume_id", "size_gb", "iops", F.explode("attachments").alias("a"))
           .select(*scope, "volume_id", "size_gb", "iops", F.col("a.instance_id").alias("instance_id")))
    out = att.join(instance_environments(inventory, scope), ["instance_id", *scope], "left")
    if env != "all":
        out = out.filter(F.col("environment") == env.lower())
    return out.select(*scope, "volume_id", "instance_id", "environment", "size_gb",
                      F.when(F.col("iops") >= 3000, F.col("iops")).alias("iops"))


def _volume_parents(volumes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Edges volume -> source volume, where both the snapshot and that volume exist."""
    vols = volumes.select("volume_id", "snapshot_id").distinct()
    snaps = snapshots.select("snapshot_id", F.col("volume_id").alias("parent")).distinct()
    known = volumes.select(F.col("volume_id").alias("parent")).distinct()
    return (vols.filter(F.col("snapshot_id").isNotNull() & (F.col("snapshot_id") != ""))
            .join(snaps, "snapshot_id", "inner")
            .filter(F.col("parent").isNotNull() & (F.col("parent") != ""))
            .join(known, "parent", "left_semi")
            .select("volume_id", "parent"))


def _cut(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iterative plan: write it as a table in the shared folder.

    A written table (rather than ``checkpoint``) also resets the optimizer's size
    estimates, which would otherwise compound with every self-join round.
    """
    path = new_output_dir(df.sparkSession, "ancestry-step")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _jump(step: DataFrame, rounds: int) -> tuple[DataFrame, bool]:
    """Pointer doubling over a function: ``(v, to, d)`` becomes ``f^(2^k)``.

    ``step`` holds ``v, to, d`` for every node (a fixed point has ``to = v, d = 0``);
    each round composes the map with itself, so ``rounds = ceil(log2 n)`` reaches
    any node within ``n`` steps. Walks known to have reached a fixed point take no
    part in later rounds, where they would all join on it; once every walk has, the
    loop ends early and returns ``True``.
    """
    cur = step.filter(F.col("v").isNotNull()).select("v", "to", F.col("d").cast("bigint"), (F.col("d") == 0).alias("done"))
    for _ in range(rounds):
        nxt = cur.select(F.col("v").alias("to"), F.col("to").alias("_to2"), F.col("d").alias("_d2"),
                         F.col("done").alias("_done2"))
        moved = (cur.filter(~F.col("done")).join(nxt, "to", "inner")
                 .select("v", F.col("_to2").alias("to"), (F.col("d") + F.col("_d2")).alias("d"),
                         F.col("_done2").alias("done")))
        cur = _cut(cur.filter("done").unionByName(moved))
        if cur.filter(~F.col("done")).isEmpty():
            return cur.drop("done"), True
    return cur.drop("done"), False


def volume_snapshot_ancestry(spark: SparkSession, volumes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each volume's oldest existing ancestor through source snapshots.

    Walk volume -> its snapshot -> that snapshot's volume while every link exists,
    stopping before a volume would repeat. ``depth`` counts snapshot steps.

    Each volume has at most one parent, so the links form a functional graph.
    Walks that end at a volume without a parent are resolved by pointer doubling
    (``log2 n`` self-joins, each written out to cut the lineage, stopping early
    once no walk moves). Walks that run into a cycle stop at the cycle node just
    before their entry point; cycles are found from the doubled map, entries and
    lengths by a second doubling in which cycle nodes are fixed points. No
    per-volume path is ever materialised.
    """
    vol_ids = volumes.select("volume_id").distinct()
    parents = _volume_parents(volumes, snapshots)
    n = max(vol_ids.count(), 2)
    rounds = math.ceil(math.log2(n)) + 1

    step = (vol_ids.join(parents, "volume_id", "left")
            .select(F.col("volume_id").alias("v"),
                    F.coalesce(F.col("parent"), F.col("volume_id")).alias("to"),
                    F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("d")))
    step = _cut(step)
    far, settled = _jump(step, rounds)
    if settled:
        # Every walk ends at a volume without a parent: no cycles to resolve.
        return far.select(F.col("v").alias("volume_id"), F.col("to").alias("root_volume_id"),
                          F.col("d").cast("int").alias("depth"))

    # After >= n steps a walk sits on a root (a fixed point) or on a cycle.
    has_parent = parents.select(F.col("volume_id").alias("to")).distinct()
    on_cycle = far.join(has_parent, "to", "left_semi").select(F.col("to").alias("c")).distinct()
    on_cycle = _cut(on_cycle)

    # Second doubling: cycle nodes are fixed points, so walks stop at their entry.
    step2 = _cut(step.join(on_cycle.withColumnRenamed("c", "v"), "v", "left_anti")
                 .unionByName(on_cycle.select(F.col("c").alias("v"), F.col("c").alias("to"), F.lit(0).alias("d"))))
    entry, _ = _jump(step2, rounds)  # v -> first cycle node or root, tail length

    cyc_edges = parents.join(on_cycle.withColumnRenamed("c", "volume_id"), "volume_id", "left_semi")
    # Each cycle is labelled by its smallest member; its length is its member count.
    members = _cycle_ids(cyc_edges, rounds)
    length = members.groupBy("cycle").agg(F.count(F.lit(1)).alias("cycle_len"))
    pred = cyc_edges.select(F.col("parent").alias("entry_node"), F.col("volume_id").alias("before_entry"))
    cyc_info = (members.join(length, "cycle").select(F.col("v").alias("entry_node"), "cycle_len")
                .join(pred, "entry_node"))

    res = (entry.withColumnRenamed("to", "entry_node")
           .join(cyc_info, "entry_node", "left")
           .select(F.col("v").alias("volume_id"),
                   F.when(F.col("cycle_len").isNull(), F.col("entry_node"))
                   .otherwise(F.col("before_entry")).alias("root_volume_id"),
                   F.when(F.col("cycle_len").isNull(), F.col("d"))
                   .otherwise(F.col("d") + F.col("cycle_len") - 1).cast("int").alias("depth")))
    return res


def _cycle_ids(cyc_edges: DataFrame, rounds: int) -> DataFrame:
    """Label every cycle node with the smallest node id of its cycle (min-doubling)."""
    cur = _cut(cyc_edges.select(F.col("volume_id").alias("v"), F.col("parent").alias("to"),
                                F.least(F.col("volume_id"), F.col("parent")).alias("m")))
    for _ in range(rounds):
        nxt = cur.select(F.col("v").alias("to"), F.col("to").alias("_to2"), F.col("m").alias("_m2"))
        cur = _cut(cur.join(nxt, "to", "inner")
                   .select("v", F.col("_to2").alias("to"), F.least("m", "_m2").alias("m")))
    return cur.select("v", F.col("m").alias("cycle"))
