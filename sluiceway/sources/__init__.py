"""Data sources and sinks: Parquet directories, SQL databases and the paginated API."""
