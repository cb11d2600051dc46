"""Audits of CDN distributions: origins served through an access identity, their
exposure, and drift of TLS and firewall settings from a target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The minimum TLS protocol names a distribution accepts.
TLS_PROTOCOLS = ("SSLv3", "TLSv1", "TLSv1_2016", "TLSv1.1_2016", "TLSv1.2_2018",
                 "TLSv1.2_2019", "TLSv1.2_2021")


def origins_with_identity(distributions: DataFrame) -> DataFrame:
    """One row per behaviour that targets an origin with a non-empty access identity.

    ``bucket`` is the origin domain up to its first ``.``; ``behavior_index`` is the
    behaviour's position (0 is the default behaviour). Origins no behaviour
    targets give no row. Matching behaviours are picked with array functions on
    each row, so nothing is paired across rows.
    """
    origins = (distributions
               .select(F.col("id").alias("distribution_id"), "aliases", "behaviors",
                       F.explode("origins").alias("o"))
               .filter(F.col("o.access_identity").isNotNull() & (F.col("o.access_identity") != "")))
    indexed = F.transform(F.col("behaviors"), lambda b, i: F.struct(i.alias("i"), b.alias("b")))
    targeting = F.filter(indexed, lambda x: x["b"]["target_origin_id"] == F.col("o.id"))
    rows = origins.select("distribution_id", "aliases", F.col("o.id").alias("origin_id"),
                          F.substring_index(F.col("o.domain"), ".", 1).alias("bucket"),
                          F.explode(targeting).alias("x"))
    return rows.select("distribution_id", "origin_id", "bucket", "aliases",
                       F.col("x.i").cast("int").alias("behavior_index"),
                       F.col("x.b.allowed_methods").alias("allowed_methods"),
                       F.col("x.b.trusted_signers").alias("trusted_signers"),
                       F.col("x.b.trusted_key_groups").alias("trusted_key_groups"))


def policy_allows_wildcard(policy):
    """True when some statement's ``Action`` contains ``*``, whatever its effect.

    ``Statement`` may be one object or a list and ``Action`` one string or a list;
    reading ``Action`` as text keeps a list as its JSON text, which contains ``*``
    exactly when one of its actions does. Unparsable text gives null.
    """
    statements = F.from_json(F.get_json_object(policy, "$.Statement"), "array<struct<Action:string>>")
    return F.exists(statements, lambda s: s["Action"].contains("*"))


def exposure_findings(origins: DataFrame, buckets: DataFrame) -> DataFrame:
    """The first finding for each origin behaviour, clean rows dropped.

    ``insecure_policy`` (the bucket policy allows a wildcard action),
    ``insecure_method`` (``PUT`` or ``DELETE`` allowed), ``insecure_access_viewer``
    (neither trusted signers nor trusted key groups). No policy, an unknown bucket
    or unparsable policy text gives no policy finding.
    """
    # Each policy becomes one flag before the join, so no policy text is moved.
    flagged = buckets.select(F.col("name").alias("bucket"), policy_allows_wildcard(F.col("policy")).alias("wildcard"))
    rows = origins.join(flagged, "bucket", "left")
    methods = F.coalesce(F.col("allowed_methods"), F.array().cast("array<string>"))
    finding = (F.when(F.coalesce("wildcard", F.lit(False)), F.lit("insecure_policy"))
               .when(F.array_contains(methods, "PUT") | F.array_contains(methods, "DELETE"),
                     F.lit("insecure_method"))
               .when(~(F.coalesce(F.col("trusted_signers"), F.lit(False))
                       | F.coalesce(F.col("trusted_key_groups"), F.lit(False))),
                     F.lit("insecure_access_viewer")))
    return (rows.select("distribution_id", "origin_id", "bucket", "behavior_index", finding.alias("finding"))
            .filter(F.col("finding").isNotNull()))


def origin_override_plan(distributions: DataFrame, overrides: DataFrame) -> DataFrame:
    """What moving origins to new domains would change.

    ``overrides`` holds ``distribution_id, origin_id, new_domain`` and a ``position``; a
    repeated origin keeps its last row. There is one row for each override and origin of
    that id, ``changed`` or ``unchanged``. An override without an origin has one row, with
    status ``unknown_distribution`` or ``unknown_origin``.
    """
    last = F.max(F.struct("position", "new_domain")).alias("_l")
    wanted = (overrides.groupBy("distribution_id", "origin_id").agg(last)
              .select("distribution_id", "origin_id", F.col("_l.new_domain").alias("new_domain")))
    origins = distributions.select(F.col("id").alias("distribution_id"), F.explode("origins").alias("o")).select(
        "distribution_id", F.col("o.id").alias("origin_id"), F.col("o.domain").alias("old_domain"), F.lit(True).alias("_found"))
    known = distributions.select(F.col("id").alias("distribution_id"), F.lit(True).alias("_known")).distinct()
    status = (F.when(F.col("_known").isNull(), F.lit("unknown_distribution"))
              .when(F.col("_found").isNull(), F.lit("unknown_origin"))
              .when(F.col("old_domain").eqNullSafe(F.col("new_domain")), F.lit("unchanged")).otherwise(F.lit("changed")))
    return (wanted.join(origins, ["distribution_id", "origin_id"], "left").join(known, "distribution_id", "left")
            .select("distribution_id", "origin_id", "old_domain", "new_domain", status.alias("status")))


def origin_exposure_report(findings: DataFrame) -> DataFrame:
    """Findings per distribution and kind: behaviours and distinct buckets."""
    return findings.groupBy("distribution_id", "finding").agg(
        F.count(F.lit(1)).alias("behaviors"), F.count_distinct("bucket").alias("buckets"))


def tls_drift(distributions: DataFrame, target: str) -> DataFrame:
    """Distributions whose minimum TLS protocol is not ``target`` (null differs)."""
    if target not in TLS_PROTOCOLS:
        raise ValueError(f"unknown TLS protocol {target!r}; expected one of {TLS_PROTOCOLS}")
    return (distributions.filter(~F.col("min_tls").eqNullSafe(F.lit(target)))
            .select("id", F.col("min_tls").alias("old_value"), F.lit(target).alias("new_value")))


def firewall_acl_drift(distributions: DataFrame, target: str, ids=None, only_if_unset: bool = False) -> DataFrame:
    """Distributions whose firewall ACL should be set to ``target``.

    Candidates are all distributions or those listed in ``ids``; a distribution is
    kept when its ACL differs from the target, or, with ``only_if_unset``, when it
    has none.
    """
    rows = distributions
    if ids is not None:
        rows = rows.filter(F.col("id").isin(list(ids)))
    keep = ~F.col("web_acl_id").eqNullSafe(F.lit(target))
    if only_if_unset:
        keep = F.col("web_acl_id").isNull()
    return rows.filter(keep).select("id", F.col("web_acl_id").alias("old_value"),
                                    F.lit(target).alias("new_value"))


def setting_drift(distributions: DataFrame, setting: str, target: str, ids=None,
                  only_if_unset: bool = False) -> DataFrame:
    """Distributions to change for one setting: ``tls`` or ``firewall_acl``."""
    if setting == "tls":
        return tls_drift(distributions, target)
    if setting == "firewall_acl":
        return firewall_acl_drift(distributions, target, ids, only_if_unset)
    raise ValueError(f"unknown setting {setting!r}; expected 'tls' or 'firewall_acl'")
