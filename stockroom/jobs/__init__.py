"""Ready-to-run jobs.

Every function here takes ``(spark, tables_dir)`` — a session and the
folder holding the ERP extracts as ``<table>.parquet`` — plus keyword
parameters with defaults, and returns the job's result as a lazy
DataFrame.  Jobs with side effects (targets, snapshots, streams) write
under the session's shared checkpoint folder unless given a path.
"""
