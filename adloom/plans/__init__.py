"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take `warehouse_dir`. Reusing a directory resumes or reruns the job
there; if it is omitted, the job uses a new directory under `spark.checkpoint.dir`.

Terminology: an *event* is a row of `clicks_conversions`, and its *kind* is its conversion type,
trimmed and lowercased. The kind 'click' is a click; any other is a *conversion*. An event with a
blank type has a null kind and is neither.

Most modules have a companion `*_sql` module with reference queries in plain DuckDB SQL, which are
not designed to scale. The tests check each job's output against them.
"""
