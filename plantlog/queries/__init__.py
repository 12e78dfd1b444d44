"""Predefined jobs over a directory of Parquet tables, each with the signature (spark, data_dir).

Each job supplies its configuration and delegates to the rest of the library. Input tables are never
modified: stores and outputs are written to new directories under `spark.checkpoint.dir`.
"""
