"""Readers and writers: Parquet tables, event JSON lines, listing CSV, manifests."""
