"""Writers: keyed serving tables, day-partitioned history, published
models, scan results, quarantine and the chunk index."""
