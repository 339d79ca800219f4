"""Job definitions, composed of sources, operators and sinks.

Every job is called as `job(spark, data_dir)`, where `data_dir` contains the input tables, and returns a DataFrame.
A job that writes output also takes `output_dir`, and finishes writing before it returns. Each module's
`__all__` lists its jobs. The `sql` folder contains equivalent DuckDB queries for many of the jobs.
"""
