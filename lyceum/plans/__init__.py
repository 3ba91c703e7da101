"""Reports, integrity checks, table changes and derivation jobs."""
