"""Structured Streaming jobs.

Each `start_*` function takes live streams and a warehouse and returns the running query. Each
`stream_*` function replays stored tables through one of those queries and returns the final result,
which is independent of micro-batch boundaries. When called again with the same `warehouse_dir`, it
resumes from its checkpoint and processes any rows added since the last run.
"""
