"""Access reviews: credential revocation plans, directory membership lookups and
single-sign-on assignments made directly to users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.operators.inventory import resources_of_type

# Revocation steps: (step, kind, action, only with delete). Step order is the order
# in which rights are removed; with delete, step 5 deletes an MFA device only when
# its serial contains "mfa/".
REVOCATION_RULES = [
    (1, "access_key", "deactivate", False),
    (1, "access_key", "delete", True),
    (2, "login_profile", "delete", False),
    (3, "ssh_key", "deactivate", False),
    (3, "ssh_key", "delete", True),
    (4, "repo_credential", "deactivate", False),
    (4, "repo_credential", "delete", True),
    (5, "mfa_device", "deactivate", False),
    (5, "mfa_device", "delete", True),
    (6, "attached_policy", "detach", True),
    (6, "inline_policy", "delete", True),
    (7, "group", "remove", True),
    (8, "user", "delete", True),
]


def revocation_rules(spark: SparkSession, delete: bool = False) -> DataFrame:
    """The rule table as a DataFrame (a fixed, small list)."""
    rules = [r for r in REVOCATION_RULES if delete or not r[3]]
    return spark.createDataFrame([(s, k, a) for s, k, a, _ in rules], "step int, kind string, action string")


def revocation_plan(spark: SparkSession, grants: DataFrame, users: DataFrame | None,
                    delete: bool = False) -> DataFrame:
    """Ordered actions revoking the listed users' credentials (and rights, with ``delete``).

    ``users`` has a ``username`` column (exact names); None means every user in
    ``grants``. Repeated grant rows count once.
    """
    rows = grants.select("username", "kind", "grant_id")
    if users is not None:
        rows = rows.join(users.select("username").distinct(), "username", "left_semi")
    rows = rows.distinct()
    plan = rows.join(F.broadcast(revocation_rules(spark, delete)), "kind", "inner")
    mfa_delete = (F.col("kind") == "mfa_device") & (F.col("action") == "delete")
    plan = plan.filter(~mfa_delete | F.col("grant_id").contains("mfa/"))
    return plan.select("username", "step", "kind", "grant_id", "action")


def directory_user_import_ids(inventory: DataFrame, names: DataFrame | None) -> DataFrame:
    """User names to the ids under which their directory users are imported.

    An import id is ``<store>/<user id>``. A name has one row for each store that knows it,
    with the smallest user id there; a name that no complete directory row identifies
    (store, name and id) has status ``no_user``. ``names`` has a ``username`` column; None
    means every name in the directory.
    """
    users = resources_of_type(inventory, "directory_user").select("cfg.username", "cfg.store_id", "cfg.user_id")
    known = (users.filter("username is not null and store_id is not null and user_id is not null")
             .groupBy("username", "store_id").agg(F.min("user_id").alias("user_id")))
    wanted = (users if names is None else names).select("username").filter("username is not null").distinct()
    return wanted.join(known, "username", "left").select(
        "username", "store_id", "user_id", F.concat("store_id", F.lit("/"), "user_id").alias("import_id"),
        F.when(F.col("user_id").isNull(), F.lit("no_user")).otherwise(F.lit("ok")).alias("status"))


def resolve_memberships(inventory: DataFrame, names: DataFrame | None, group_id: str) -> DataFrame:
    """User names to directory user ids and their membership ids in ``group_id``.

    The smallest user id wins for a repeated name and the smallest membership id
    for a repeated membership. ``import_id`` is ``<store>/<membership>``; ``status``
    is ``no_user``, ``no_membership`` or ``ok``. ``names`` has a ``username``
    column; None means every directory user with a name.
    """
    users = (resources_of_type(inventory, "directory_user")
             .filter(F.col("cfg.username").isNotNull())
             .groupBy(F.col("cfg.username").alias("username"))
             .agg(F.min("cfg.user_id").alias("user_id")))
    members = (resources_of_type(inventory, "group_membership")
               .filter((F.col("cfg.group_id") == group_id) & F.col("cfg.membership_id").isNotNull())
               .groupBy(F.col("cfg.user_id").alias("user_id"))
               .agg(F.min(F.struct(F.col("cfg.membership_id").alias("m"),
                                   F.col("cfg.store_id").alias("s"))).alias("_m")))
    wanted = (names.select("username") if names is not None else users.select("username")).distinct()
    out = wanted.join(users, "username", "left").join(members, "user_id", "left")
    status = (F.when(F.col("user_id").isNull(), F.lit("no_user"))
              .when(F.col("_m").isNull(), F.lit("no_membership")).otherwise(F.lit("ok")))
    return out.select("username", "user_id", F.col("_m.m").alias("membership_id"),
                      F.concat(F.col("_m.s"), F.lit("/"), F.col("_m.m")).alias("import_id"),
                      status.alias("status"))


def direct_assignments(inventory: DataFrame, permission_sets) -> DataFrame:
    """Assignments in ``permission_sets`` whose principal is a ``USER``, not a group."""
    rows = resources_of_type(inventory, "sso_assignment").select("cfg.*")
    return (rows.filter(F.col("permission_set").isin(list(permission_sets))
                        & (F.col("principal_type") == "USER"))
            .select("account_id", "permission_set", "principal_id").distinct())
