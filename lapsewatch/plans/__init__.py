"""Batch jobs that read from input paths and return a result.

Every job is a function of `(spark, source)` that returns its result as a DataFrame. `source` is a
directory of input tables, or a mapping from table names to paths. Jobs that write output take an
`output_dir`; if it is omitted, they write to a new directory under `spark.checkpoint.dir`.

Each module has a `_sql` counterpart with reference queries in plain DuckDB SQL. The tests
compare their results.
"""
