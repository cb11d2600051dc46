"""Declared schemas of every table the jobs read. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, B, TS = StringType(), LongType(), BooleanType(), TimestampType()
TAG = _s(("key", S), ("value", S))

OBJECT_EVENTS = _s(("bucketname", S), ("key", S), ("version", S), ("eventname", S),
                   ("eventtime", TS), ("sequencer", S), ("sourceipaddress", S),
                   ("ingested_at", TS))
# The six columns recovery works on.
LOG_COLUMNS = ["bucketname", "key", "version", "eventname", "eventtime", "sequencer"]

OBJECT_VERSIONS = _s(("bucketname", S), ("key", S), ("version", S), ("is_latest", B),
                     ("is_delete_marker", B), ("last_modified", TS), ("size", L),
                     ("storage_class", S))
BUCKETS = _s(("name", S), ("account_id", S), ("region", S), ("versioning_status", S),
             ("policy", S), ("created_at", TS))
REPAIR_KEYS = _s(("bucketname", S), ("key", S))
ITEM_SOURCE = _s(("line_no", L), ("tenant_id", S), ("sku", S), ("quantity", S),
                 ("unit_price", S), ("label", S), ("updated", S))
ITEM_TARGET = _s(("line_no", L), ("tenant_id", S), ("sku", S), ("quantity", S),
                 ("unit_price", S), ("label", S), ("warehouse", S))
DISK_SNAPSHOTS = _s(("snapshot_id", S), ("account_id", S), ("region", S),
                    ("description", S), ("start_time", TS), ("size_gb", L),
                    ("volume_id", S), ("state", S))
ATTACHMENT = _s(("instance_id", S), ("device", S), ("state", S))
DISK_VOLUMES = _s(("volume_id", S), ("account_id", S), ("region", S), ("volume_type", S),
                  ("state", S), ("size_gb", L), ("iops", L), ("create_time", TS),
                  ("snapshot_id", S), ("attachments", ArrayType(ATTACHMENT)),
                  ("tags", ArrayType(TAG)))
INVENTORY = _s(("arn", S), ("account_id", S), ("region", S), ("resource_type", S),
               ("resource_id", S), ("captured_at", TS), ("tags", ArrayType(TAG)),
               ("config", S))
ORIGIN = _s(("id", S), ("domain", S), ("access_identity", S))
BEHAVIOR = _s(("target_origin_id", S), ("allowed_methods", ArrayType(S)),
              ("trusted_signers", B), ("trusted_key_groups", B))
DISTRIBUTIONS = _s(("id", S), ("account_id", S), ("aliases", ArrayType(S)),
                   ("web_acl_id", S), ("min_tls", S), ("origins", ArrayType(ORIGIN)),
                   ("behaviors", ArrayType(BEHAVIOR)))
ACCESS_GRANTS = _s(("username", S), ("kind", S), ("grant_id", S), ("account_id", S),
                   ("status", S), ("created_at", TS))
DATABASE_HOSTS = _s(("line_no", L), ("db_name", S), ("db_host", S))
DATABASE_DUMPS = _s(("key", S), ("size", L), ("last_modified", TS))
RESTORE_TARGETS = _s(("line_no", L), ("source_resource", S), ("dst_resource", S))
ENCRYPTION_KEYS = _s(("key_arn", S), ("key_manager", S))

TABLES = {
    "object_events": OBJECT_EVENTS,
    "object_versions": OBJECT_VERSIONS,
    "buckets": BUCKETS,
    "repair_keys": REPAIR_KEYS,
    "item_source": ITEM_SOURCE,
    "item_target": ITEM_TARGET,
    "disk_snapshots": DISK_SNAPSHOTS,
    "disk_volumes": DISK_VOLUMES,
    "inventory": INVENTORY,
    "distributions": DISTRIBUTIONS,
    "access_grants": ACCESS_GRANTS,
    "database_hosts": DATABASE_HOSTS,
    "database_dumps": DATABASE_DUMPS,
    "restore_targets": RESTORE_TARGETS,
    "encryption_keys": ENCRYPTION_KEYS,
}

# Notification event as JSON: camel-case names, all text. Matching is by exact name.
EVENT_JSON = _s(("eventTime", S), ("bucketName", S), ("key", S), ("version", S),
                ("eventName", S), ("sourceIPAddress", S), ("sequencer", S))

# Version listing export as CSV: every cell is text until typed.
VERSION_CSV = _s(*[(f.name, S) for f in OBJECT_VERSIONS.fields])
