"""Audits of storage and configuration listings: buckets, batch jobs, tags,
parameters, DNS records, search snapshots and backup recovery points."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.functions import parse_utc_seconds
from stratalog.operators.inventory import resources_of_type, unique_resources

# Name fragments that mark a bucket as a website or source bucket (lower case).
VERSIONING_IGNORED_FRAGMENTS = ("website", "src", "source")


def versioned_buckets(buckets: DataFrame, ignore=VERSIONING_IGNORED_FRAGMENTS) -> DataFrame:
    """Buckets with versioning ``Enabled`` whose lower-cased name has none of ``ignore``."""
    name = F.lower(F.col("name"))
    keep = F.col("versioning_status") == "Enabled"
    for frag in ignore:
        keep = keep & ~name.contains(frag)
    return buckets.filter(keep).select("name", "account_id", "region")


def _utc_midnight(day) -> _dt.datetime:
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)


def batch_jobs(inventory: DataFrame) -> DataFrame:
    """Batch jobs with status and creation time typed."""
    jobs = resources_of_type(inventory, "batch_job")
    return jobs.select(F.col("resource_id").alias("job_id"), "account_id", "region",
                       F.col("cfg.status").alias("status"),
                       parse_utc_seconds(F.col("cfg.creation_time")).alias("creation_time"))


def stale_batch_jobs(inventory: DataFrame, before) -> DataFrame:
    """``Suspended`` jobs created strictly before UTC midnight of ``before``."""
    cutoff = F.lit(_utc_midnight(before))
    return (batch_jobs(inventory)
            .filter((F.col("status") == "Suspended") & (F.col("creation_time") < cutoff))
            .select("job_id", "account_id", "region", "creation_time"))


def stale_batch_jobs_totals(inventory: DataFrame, before) -> DataFrame:
    """Jobs scanned and jobs matched, in one pass."""
    cutoff = F.lit(_utc_midnight(before))
    return batch_jobs(inventory).agg(
        F.count(F.lit(1)).alias("scanned"),
        F.count_if((F.col("status") == "Suspended") & (F.col("creation_time") < cutoff)).alias("matched"))


def _tag_matches(key: str, values: list):
    def test(tag):
        return (tag["key"] == key) & tag["value"].isin(values)
    return test


def select_resources_by_tags(inventory: DataFrame, types=(), tag_filter: dict | None = None) -> DataFrame:
    """Resources of chosen types whose tags match: AND across keys, OR within a key.

    ``tag_filter`` maps a tag key to one accepted value or a list of them. Null
    tags match only an empty filter. ``name`` is the part of the ARN after its
    last ``:``.
    """
    rows = unique_resources(inventory, types)
    conds = []
    for key, accepted in (tag_filter or {}).items():
        values = [accepted] if isinstance(accepted, str) else list(accepted)
        conds.append(F.exists(F.col("tags"), _tag_matches(key, values)))
    if conds:
        rows = rows.filter(reduce(lambda a, b: a & b, conds))
    return rows.select("arn", "resource_type", F.substring_index("arn", ":", -1).alias("name"))


def find_parameters(inventory: DataFrame, path: str, value: str, exact: bool = True) -> DataFrame:
    """Parameters at or under ``path`` (whole segments) whose value matches.

    A trailing ``/`` on ``path`` is ignored and ``/`` means all. The value test is
    equality, or containment when ``exact`` is false; both are case-sensitive.
    """
    params = resources_of_type(inventory, "parameter").select(
        F.col("cfg.name").alias("name"), F.col("cfg.value").alias("value"), "account_id", "region")
    prefix = path.rstrip("/")
    if prefix:
        params = params.filter((F.col("name") == prefix) | F.col("name").startswith(prefix + "/"))
    match = (F.col("value") == value) if exact else F.col("value").contains(value)
    return params.filter(match).distinct()


def dns_record_sets(inventory: DataFrame) -> DataFrame:
    """DNS record sets with typed fields."""
    return resources_of_type(inventory, "dns_record_set").select("cfg.*")


def flatten_dns_records(inventory: DataFrame, default_ttl: int = 300) -> DataFrame:
    """Zone-file lines: one per record value, in list order, plus one per alias.

    A line is ``name, <ttl>s, IN, type, value`` joined by tabs; an alias line
    ends with ``<alias> ; Alias``. A missing TTL is ``default_ttl``.
    """
    sets = dns_record_sets(inventory)
    ttl = F.concat(F.coalesce(F.col("ttl"), F.lit(default_ttl)).cast("string"), F.lit("s"))
    values = F.coalesce(F.col("values"), F.array().cast("array<string>"))
    alias = F.when(F.col("alias_target").isNotNull(),
                   F.array(F.concat(F.col("alias_target"), F.lit(" ; Alias")))).otherwise(
        F.array().cast("array<string>"))
    targets = F.concat(values, alias)
    lines = sets.select("zone", "name", "type", ttl.alias("_ttl"), F.posexplode(targets).alias("position", "_v"))
    line = F.concat_ws("\t", F.col("name"), F.col("_ttl"), F.lit("IN"), F.col("type"), F.col("_v"))
    return lines.select("zone", "name", "type", F.col("position").cast("int"), line.alias("line"))


def latest_snapshot_indices(inventory: DataFrame, name: str | None = None, skip_hidden: bool = True,
                            scope=()) -> DataFrame:
    """Per repository, the latest snapshot (or the named one) and its indices.

    Latest is the greatest end time, whatever the snapshot state, ties by the
    greatest name. Index names keep their order; with ``skip_hidden`` those
    starting with ``.`` are dropped. Returned as one comma-joined string.
    With ``scope`` (for example account and region) a repository is picked per scope.
    """
    scope = list(scope)
    snaps = resources_of_type(inventory, "search_snapshot").select(*scope, "cfg.*")
    if name is not None:
        snaps = snaps.filter(F.col("snapshot") == name)
    best = snaps.groupBy(*scope, "repository").agg(F.max(F.struct(
        F.col("end_time_in_millis").alias("t"), F.col("snapshot").alias("s"),
        F.col("indices").alias("i"))).alias("b"))
    indices = F.col("b.i")
    if skip_hidden:
        indices = F.filter(indices, lambda x: ~x.startswith("."))
    return best.select(*scope, "repository", F.col("b.s").alias("snapshot"),
                       F.col("b.t").alias("end_time_in_millis"), F.array_join(indices, ",").alias("indices"))


SUPPORTED_RESTORE_TYPES = ("S3", "DynamoDB", "EFS")


def chosen_recovery_points(inventory: DataFrame, mapping: DataFrame, vault: str) -> DataFrame:
    """A completed recovery point in ``vault`` for each source resource of ``mapping``.

    ``mapping`` has ``source_resource, dst_resource, position``; a repeated source
    keeps its last row. The newest point wins, ties by smallest ARN. ``status`` is
    ``no_recovery_point``, ``unsupported_type`` or ``ok``; the key ARN is given
    only for encrypted points, which ``is_encrypted`` tells.
    """
    last = F.max(F.struct(F.col("position").alias("p"), F.col("dst_resource").alias("d")))
    targets = mapping.groupBy("source_resource").agg(last.alias("_l")).select(
        "source_resource", F.col("_l.d").alias("dst_resource"))
    points = (resources_of_type(inventory, "recovery_point")
              .filter((F.col("cfg.vault") == vault) & (F.col("cfg.status") == "COMPLETED"))
              .select(F.col("cfg.resource_name").alias("source_resource"),
                      F.col("arn"), F.col("cfg.resource_type").alias("resource_type"),
                      F.col("cfg.role_arn").alias("role_arn"),
                      F.when(F.col("cfg.is_encrypted"), F.col("cfg.key_arn")).alias("key_arn"),
                      F.coalesce("cfg.is_encrypted", F.lit(False)).alias("is_encrypted"),
                      parse_utc_seconds(F.col("cfg.created")).alias("created")))
    # Newest first, then smallest ARN, as one min over (-created, arn); a point
    # without a creation time sorts after every dated one.
    age = F.coalesce(-F.unix_micros("created"), F.lit(2**63 - 1))
    chosen = points.groupBy("source_resource").agg(
        F.min(F.struct(age.alias("age"), "arn", "resource_type", "role_arn", "key_arn", "is_encrypted")).alias("_p"))
    picked = targets.join(chosen, "source_resource", "left")
    status = (F.when(F.col("_p").isNull(), F.lit("no_recovery_point"))
              .when(~F.coalesce(F.col("_p.resource_type").isin(list(SUPPORTED_RESTORE_TYPES)), F.lit(False)),
                    F.lit("unsupported_type"))
              .otherwise(F.lit("ok")))
    return picked.select("source_resource", "dst_resource",
                         F.col("_p.arn").alias("recovery_point_arn"),
                         F.col("_p.resource_type").alias("resource_type"),
                         F.col("_p.role_arn").alias("role_arn"), F.col("_p.key_arn").alias("key_arn"),
                         status.alias("status"), F.col("_p.is_encrypted").alias("is_encrypted"))


def pick_recovery_points(inventory: DataFrame, mapping: DataFrame, vault: str) -> DataFrame:
    """The points of :func:`chosen_recovery_points` without the encryption flag."""
    return chosen_recovery_points(inventory, mapping, vault).drop("is_encrypted")


def restore_request_options(points: DataFrame, keys: DataFrame) -> DataFrame:
    """Options of the restore request of every usable point, one row an option.

    ``points`` comes from :func:`chosen_recovery_points`; ``keys`` lists ``key_arn`` and
    ``key_manager``. An encrypted point's key is named only if the customer manages it;
    the service finds its own keys. What each type of resource needs is stated below.
    Returns ``source_resource, recovery_point_arn, role_arn, option, value``.
    """
    own_keys = keys.filter(F.col("key_manager") == "CUSTOMER").select("key_arn", F.col("key_arn").alias("_key")).distinct()
    usable = points.filter(F.col("status") == "ok").join(own_keys, "key_arn", "left")
    destination, key, encrypted = F.col("dst_resource"), F.col("_key"), F.col("is_encrypted").cast("string")
    by_type = {
        "DynamoDB": {"targetTableName": destination, "kmsMasterKeyArn": key,
                     "encryptionType": F.when(F.col("is_encrypted"), "KMS").otherwise("Default")},
        "EFS": {"newFileSystem": F.lit("false"), "file-system-id": destination, "Encrypted": encrypted, "KmsKeyId": key},
        "S3": {"DestinationBucketName": destination, "NewBucket": F.lit("false"), "CreationToken": F.lit("bucket-restore"),
               "Encrypted": encrypted, "KMSKey": key,
               "EncryptionType": F.when(F.col("is_encrypted"), F.when(key.isNotNull(), "SSE-KMS").otherwise("SSE-S3"))},
    }
    options = F.coalesce(*[F.when(F.col("resource_type") == kind, F.array(*[
        F.struct(F.lit(name).alias("option"), value.alias("value")) for name, value in found.items()]))
        for kind, found in by_type.items()])
    return (usable.withColumn("o", F.explode(options)).filter("o.value is not null")
            .select("source_resource", "recovery_point_arn", "role_arn", "o.option", "o.value"))
