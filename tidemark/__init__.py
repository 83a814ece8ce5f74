"""tidemark: PySpark analytics for store exports, gateway logs, games medals and a coding platform.

Every operator is a function from DataFrames to a DataFrame built from Spark's built-in
expressions, so Catalyst can prune columns, push filters to the scan and plan partial
aggregation. Entry points that read whole tables live in :mod:`tidemark.queries`.
"""

__version__ = "0.1.0"
