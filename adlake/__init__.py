"""adlake: sponsored-product advertising reports as Spark DataFrame jobs.

Dated bulk reports are imported into a date-partitioned Parquet history; the
history feeds latest-state views, daily trends, action labels, keyword and
campaign classes and scorecards.  See README.md for the job list.
"""
