"""ledgerlake: retail-banking batch analytics on Apache Spark.

Landed extracts (CSV, multi-line JSON, Parquet, ZIP archives) become raw
"bronze" tables, reusable DataFrame operators clean them into "silver"
tables under named data-quality rules, and report plans answer the bank's
questions about accounts, loans, credit scores, branches and transactions.

Everything is expressed with the DataFrame API so that Catalyst can push
filters and projections into the scans and adaptive execution can size
shuffles, handle skewed keys and pick broadcast joins from runtime sizes.
"""

__version__ = "0.4.0"
