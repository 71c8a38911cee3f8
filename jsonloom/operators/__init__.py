"""DataFrame-level operators: unnesting, typed records, keys, merges, audits,
profiles and posting-table search."""
