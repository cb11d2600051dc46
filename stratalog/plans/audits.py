"""Inventory audit jobs. Each reads exported listings and returns a report; none
changes a live resource."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.operators import access_audits as AA
from stratalog.operators import cdn_audits as CA
from stratalog.operators import compute_audits as PA
from stratalog.operators import config_audits as GA
from stratalog.operators.inventory import resources_of_type
from stratalog.session import new_output_dir
from stratalog.sources.tables import read_table, rebalance, work_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def versioned_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned buckets that are neither website nor source buckets."""
    return GA.versioned_buckets(_t(spark, tables_dir, "buckets"))


def stale_batch_jobs(spark: SparkSession, tables_dir: str, before: str = "2026-03-15",
                     out_dir: str | None = None) -> DataFrame:
    """Suspended batch jobs created before ``before``; writes the jobs scanned and matched."""
    inv = _t(spark, tables_dir, "inventory")
    out = (out_dir or new_output_dir(spark, "stale-jobs")).rstrip("/")
    GA.stale_batch_jobs_totals(inv, before).write.parquet(f"{out}/totals")
    return GA.stale_batch_jobs(inv, before)


def select_resources_by_tags(spark: SparkSession, tables_dir: str, types=("instance", "image", "batch_job"),
                             tag_filter=None) -> DataFrame:
    """Resources of ``types`` whose tags match ``tag_filter`` (production by default)."""
    if tag_filter is None:
        tag_filter = {"Environment": ["prod", "Prod", "PROD"]}
    return GA.select_resources_by_tags(_t(spark, tables_dir, "inventory"), types, tag_filter)


def find_parameters(spark: SparkSession, tables_dir: str, path: str = "/", value: str = "cobalt",
                    exact: bool = True) -> DataFrame:
    """Parameters under ``path`` whose value matches ``value``."""
    return GA.find_parameters(_t(spark, tables_dir, "inventory"), path, value, exact)


def flatten_dns_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-file lines of every DNS record set."""
    return GA.flatten_dns_records(_t(spark, tables_dir, "inventory"))


# Characters that would end or change a line of a zone file, and their escapes there.
_ZONE_ESCAPES = (("\\", "\\092"), ("\n", "\\010"), ("\r", "\\013"))


def _escaped(line: str) -> Column:
    text = F.col(line)
    for char, escape in _ZONE_ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escape))
    return text


def _unescaped(line: str) -> Column:
    text = F.col(line)
    for char, escape in reversed(_ZONE_ESCAPES):
        text = F.replace(text, F.lit(escape), F.lit(char))
    return text


def export_dns_zones(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the record lines as text files per zone and read them back.

    A line break within a record is written as ``\\010`` or ``\\013``, the escapes of zone
    files, and a backslash as ``\\092``, so every record is one line of its file.
    """
    out = (out_dir or new_output_dir(spark, "zones")).rstrip("/")
    lines = GA.flatten_dns_records(_t(spark, tables_dir, "inventory"))
    zoned = lines.select(F.col("zone").alias("zone_name"), _escaped("line").alias("value"))
    rebalance(zoned, "zone_name").write.partitionBy("zone_name").text(f"{out}/zones")
    back = spark.read.schema("value string, zone_name string").text(f"{out}/zones")
    return back.select(F.col("zone_name").alias("zone"), _unescaped("value").alias("line"))


def latest_snapshot_indices(spark: SparkSession, tables_dir: str, name: str | None = None,
                            skip_hidden: bool = True) -> DataFrame:
    """Per search repository, the latest (or named) snapshot and its indices."""
    return GA.latest_snapshot_indices(_t(spark, tables_dir, "inventory"), name, skip_hidden)


def pick_recovery_points(spark: SparkSession, tables_dir: str, vault: str = "daily-vault",
                         mapping: DataFrame | None = None) -> DataFrame:
    """Recovery points to restore each mapped resource from.

    Without a mapping, every resource that has a recovery point in the inventory
    is mapped to ``<name>-restored``.
    """
    inv = _t(spark, tables_dir, "inventory")
    if mapping is None:
        names = (resources_of_type(inv, "recovery_point")
                 .select(F.col("cfg.resource_name").alias("source_resource"))
                 .filter(F.col("source_resource").isNotNull()).distinct())
        mapping = names.select("source_resource",
                               F.concat("source_resource", F.lit("-restored")).alias("dst_resource"),
                               F.lit(0).alias("position"))
    return GA.pick_recovery_points(inv, mapping, vault)


def backup_restore_requests(spark: SparkSession, tables_dir: str, vault: str = "default", out_dir: str | None = None) -> DataFrame:
    """Options of the restore request of every resource in the control list ``restore_targets``.

    Resources without a usable recovery point are written as a report with their status.
    Nothing is restored: a tool that starts restores reads the options.
    """
    out = (out_dir or new_output_dir(spark, "restore-requests")).rstrip("/")
    targets = _t(spark, tables_dir, "restore_targets").withColumnRenamed("line_no", "position")
    points = work_table(GA.chosen_recovery_points(_t(spark, tables_dir, "inventory"), targets, vault), "recovery-points")
    (points.filter(F.col("status") != "ok").select("source_resource", "dst_resource", "recovery_point_arn", "status")
     .write.parquet(f"{out}/unusable"))
    return GA.restore_request_options(points, _t(spark, tables_dir, "encryption_keys"))


def snapshot_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage and existence flags of every disk snapshot."""
    return PA.snapshot_lineage(_t(spark, tables_dir, "disk_snapshots"), _t(spark, tables_dir, "disk_volumes"),
                               _t(spark, tables_dir, "inventory"))


def orphan_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose image is gone or unnamed and that are not backups or copies."""
    return PA.orphan_snapshots(snapshot_lineage(spark, tables_dir))


def snapshot_cleanup_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lineage of every snapshot with an orphan flag, written as a report table."""
    out = (out_dir or new_output_dir(spark, "snapshot-report")).rstrip("/")
    PA.snapshot_cleanup_report(snapshot_lineage(spark, tables_dir)).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def unused_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unattached volumes with sorted tags and whether their source snapshot is gone."""
    return PA.unused_volumes(_t(spark, tables_dir, "disk_volumes"), _t(spark, tables_dir, "disk_snapshots"))


def volume_migration_plan(spark: SparkSession, tables_dir: str, env: str = "all") -> DataFrame:
    """Attached gp2 volumes to migrate, for one environment or ``all``."""
    return PA.volume_migration_plan(_t(spark, tables_dir, "disk_volumes"), _t(spark, tables_dir, "inventory"), env)


def volume_snapshot_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each volume's oldest existing ancestor through source snapshots."""
    return PA.volume_snapshot_ancestry(spark, _t(spark, tables_dir, "disk_volumes"),
                                       _t(spark, tables_dir, "disk_snapshots"))


def origins_with_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CDN origins with an access identity and the behaviours that target them."""
    return CA.origins_with_identity(_t(spark, tables_dir, "distributions"))


def exposure_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First security finding per origin behaviour backed by a bucket."""
    return CA.exposure_findings(origins_with_identity(spark, tables_dir), _t(spark, tables_dir, "buckets"))


def origin_exposure_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Findings counted per distribution and kind, written as a report table."""
    out = (out_dir or new_output_dir(spark, "exposure-report")).rstrip("/")
    CA.origin_exposure_report(exposure_findings(spark, tables_dir)).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def tls_drift(spark: SparkSession, tables_dir: str, target: str = "TLSv1.2_2021") -> DataFrame:
    """Distributions whose minimum TLS protocol is not ``target``."""
    return CA.tls_drift(_t(spark, tables_dir, "distributions"), target)


def firewall_acl_drift(spark: SparkSession, tables_dir: str, target: str = "acl-0", ids=None,
                       only_if_unset: bool = False) -> DataFrame:
    """Distributions whose firewall ACL should become ``target``."""
    return CA.firewall_acl_drift(_t(spark, tables_dir, "distributions"), target, ids, only_if_unset)


def revocation_plan(spark: SparkSession, tables_dir: str, users=None, delete: bool = False) -> DataFrame:
    """Revocation actions for ``users`` (names; None means every user in the grants).

    Deletions are planned only if ``delete`` asks for them.
    """
    names = None
    if users is not None:
        names = spark.createDataFrame([(u,) for u in users], "username string")
    return AA.revocation_plan(spark, _t(spark, tables_dir, "access_grants"), names, delete)


def resolve_memberships(spark: SparkSession, tables_dir: str, names=None, group_id: str = "grp-000001") -> DataFrame:
    """Directory user and membership ids for ``names`` (None: every directory user)."""
    df = None
    if names is not None:
        df = spark.createDataFrame([(n,) for n in names], "username string")
    return AA.resolve_memberships(_t(spark, tables_dir, "inventory"), df, group_id)


def direct_assignments(spark: SparkSession, tables_dir: str,
                       permission_sets=("ps-Admin", "ps-PowerUser", "ps-Billing")) -> DataFrame:
    """Assignments in ``permission_sets`` made directly to users."""
    return AA.direct_assignments(_t(spark, tables_dir, "inventory"), permission_sets)


def directory_user_import_ids(spark: SparkSession, tables_dir: str, names=None) -> DataFrame:
    """Import ids of directory users for ``names`` (None: every name in the directory)."""
    df = None if names is None else spark.createDataFrame([(n,) for n in names], "username string")
    return AA.directory_user_import_ids(_t(spark, tables_dir, "inventory"), df)


def origin_override_plan(spark: SparkSession, tables_dir: str, overrides: DataFrame) -> DataFrame:
    """Old and new domain of every origin that ``overrides`` would move."""
    return CA.origin_override_plan(_t(spark, tables_dir, "distributions"), overrides)
