"""lexiroute: word statistics, itemset mining and air-network analytics on Spark.

Every operator is a function from DataFrames to a DataFrame, built from Spark SQL
expressions so that Catalyst can prune columns, push filters into the scan and plan
shuffles.  Table-level jobs live in :mod:`lexiroute.plans`; they take a session and the
folder that holds the tables, and return a DataFrame without triggering an action
(except where the job's purpose is to write a table).
"""

__version__ = "0.1.0"
