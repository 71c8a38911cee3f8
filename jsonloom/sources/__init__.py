"""Sources and sinks: landed tables, raw files, paged and per-request feeds, CSV."""
