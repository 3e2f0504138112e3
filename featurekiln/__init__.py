"""featurekiln: daily feature tables for rental listings, built and served with Spark.

One declarative definition turns a listing master and three activity logs into a
day-partitioned feature table, and the same table drives a serving view, a keyed
lookup snapshot and dated CSV exports.  Every job is a DataFrame plan over Parquet.
"""

__version__ = "0.1.0"
