"""Column expressions shared by the operators. All are native Spark expressions."""

from stratalog.functions.exprs import (
    UTC_SECONDS_FORMAT, config_struct, format_utc_seconds, parse_utc_seconds,
    percent_decode, sequencer_order, version_text,
)

__all__ = ["UTC_SECONDS_FORMAT", "config_struct", "format_utc_seconds",
           "parse_utc_seconds", "percent_decode", "sequencer_order", "version_text"]
