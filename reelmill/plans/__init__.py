"""Batch jobs. Each job reads its inputs, applies operators, writes any outputs and returns its result.

Every job takes the Spark session and `data_dir`, the folder containing the input tables as `{name}.parquet`.
Single-input jobs also accept a direct path to the table. Jobs that write take an `output` folder,
which defaults to a new folder under `spark.checkpoint.dir`.
"""
