"""Data sources and sinks: Parquet directories, published stores and CSV deliveries."""
