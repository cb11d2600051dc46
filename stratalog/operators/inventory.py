"""Typed views over the resource ``inventory`` export.

One inventory row is one captured resource; ``config`` is its JSON document. Rows
equal in ``arn`` are copies, so each view keeps one row per ``arn``. Config fields
are read with a declared schema: text that does not parse, or lacks a field,
gives nulls rather than an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType, StructField,
                               StructType)

from stratalog.functions import config_struct


def _fields(**types) -> StructType:
    return StructType([StructField(n, t, True) for n, t in types.items()])


S, L, B = StringType(), LongType(), BooleanType()
CONFIG_SCHEMAS = {
    "instance": _fields(state=S, instance_type=S),
    "image": _fields(name=S, state=S),
    "batch_job": _fields(status=S, creation_time=S, operation=S, total_objects=L),
    "parameter": _fields(name=S, type=S, value=S),
    "dns_record_set": _fields(zone=S, name=S, type=S, ttl=L, values=ArrayType(S), alias_target=S),
    "recovery_point": _fields(vault=S, resource_arn=S, resource_name=S, resource_type=S, status=S,
                              role_arn=S, is_encrypted=B, key_arn=S, created=S),
    "search_snapshot": _fields(repository=S, snapshot=S, state=S, end_time_in_millis=L,
                               indices=ArrayType(S)),
    "directory_user": _fields(store_id=S, username=S, user_id=S),
    "group_membership": _fields(store_id=S, group_id=S, user_id=S, membership_id=S),
    "sso_assignment": _fields(account_id=S, permission_set=S, principal_type=S, principal_id=S),
}


def unique_resources(inventory: DataFrame, types=None) -> DataFrame:
    """Inventory rows of the given types (all when empty), one row per ``arn``."""
    rows = inventory
    if types:
        rows = rows.filter(F.col("resource_type").isin(list(types)))
    return rows.dropDuplicates(["arn"])


def resources_of_type(inventory: DataFrame, resource_type: str) -> DataFrame:
    """One row per resource of one type, with its config fields as columns ``cfg.*``.

    The inventory columns keep their names; config fields are under ``cfg``.
    """
    rows = unique_resources(inventory, [resource_type])
    return rows.withColumn("cfg", config_struct("config", CONFIG_SCHEMAS[resource_type]))
