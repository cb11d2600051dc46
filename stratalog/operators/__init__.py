"""DataFrame-to-DataFrame operators: recovery, version listings, items, audits."""
