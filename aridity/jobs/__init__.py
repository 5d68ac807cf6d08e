"""Runnable jobs: each takes a session and the folder holding the raw tables
(one Parquet file per table, ``<folder>/<table>.parquet``) and returns the
job's result as a DataFrame.  Jobs that load tables write them under a fresh
workspace in the session's shared checkpoint folder and return what they
wrote, read back."""
