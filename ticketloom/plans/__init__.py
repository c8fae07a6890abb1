"""Job entry points: functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` holds the input tables (see `sources.tables`). Each job reads its inputs and delegates to
`tickets`, `learning` or `streaming`. Jobs that write output take an `output_dir`, which defaults to
a new directory under `spark.checkpoint.dir`. The `plans.sql` package provides equivalent
implementations in plain SQL.
"""
