"""Read-only analyses of the fleet.

Each report is a DataFrame transformation, followed by a `(spark, data_dir)` entry point that runs it on a
directory of tables. A `*_SQL` constant holds the equivalent DuckDB reference query; the tests compare the two.
"""
