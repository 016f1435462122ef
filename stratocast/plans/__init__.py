"""Batch jobs. Each job takes a session and the root folder holding the input tables
(``<root>/<table>.parquet``), composes operators and returns the result DataFrame
without triggering it. Jobs that write tables put them under the shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.

Modules holding jobs also hold, as constants, DuckDB SQL stating what a job returns
over the same tables; the test suite compares the two.
"""
