"""Data sinks: scratch space, Parquet tables with atomic commits, and attachment stores."""
