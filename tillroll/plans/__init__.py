"""End-to-end jobs over a directory of retail tables.

Every job takes a SparkSession and that directory, and returns its result as a DataFrame. A job
that also writes files takes an `output_dir`; without one it writes to a temporary directory that
lasts for the lifetime of the application. Each `*_sql` module defines the matching job module's
expected results in DuckDB SQL, as an independent reference that the tests compare against.
"""
