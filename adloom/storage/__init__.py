"""Storage layer for job output: Parquet directories on a shared file system."""
