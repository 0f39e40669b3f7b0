"""Sources: enriched text lines, JSON documents and Parquet event tables."""
