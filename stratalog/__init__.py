"""stratalog: point-in-time recovery, version-listing analysis, item movement and
inventory audits for object stores and cloud resource listings, as Spark jobs.

Every operator is a function from DataFrames to DataFrames built from native
column expressions, so Catalyst prunes columns, pushes filters into the scan and
keeps the work inside whole-stage code generation. Whole jobs in
:mod:`stratalog.plans` read a folder of tables and write their outputs as files;
nothing ever changes a live cloud resource.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
