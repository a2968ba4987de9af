"""msgpulse: Spark-native analytics for messaging engagement exports.

The library loads message and delivery-status exports, cleans them, flags
rapid repeats, finds each message's latest status, builds the message mart and
computes engagement metrics and data-quality audits.  Every transformation is a
function from DataFrames to a DataFrame, so Catalyst sees one plan per result.

Layout:
    functions/  column expressions (time parsing, address cleaning, intervals)
    sources/    readers and writers (Parquet tables, CSV exports, JSON output)
    operators/  DataFrame -> DataFrame building blocks (staging, marts, metrics)
    plans/      jobs that read stored tables and compose operators
    streaming/  Structured Streaming loaders and incremental maintenance
"""

__all__ = ["schemas"]
