"""rillet: Spark jobs for quarter-hour water-meter interval data.

The package cleans range-export reading lines, keeps one reading per
(account, location, quarter hour) key by delivery recency, upserts the result
into a date-partitioned readings table, and derives consumption, data-quality,
device and historian views from it.  Every operator is a DataFrame to
DataFrame function built from native Spark expressions.
"""

__version__ = "0.1.0"
