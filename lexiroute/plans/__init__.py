"""Table-level jobs.

Each job takes a session and the folder holding the tables (``<name>.parquet`` per
table), wires sources to operators, and returns the result DataFrame.  Nothing runs
until the caller acts on it, except for the jobs whose purpose is to write tables.
"""
