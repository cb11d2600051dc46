"""Whole jobs. Each reads a folder of exported tables, runs its operators and
returns the resulting DataFrame; jobs with outputs write them under a folder they
are given (by default a fresh folder in the session's checkpoint location).

Every job takes ``(spark, tables_dir)`` plus keyword parameters with defaults.
"""
