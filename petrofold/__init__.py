"""petrofold: Spark-native pipeline for annual well production reports.

The package turns raw, dirty operator filings into a tested star schema
(well-years, a well dimension, a year dimension and a production fact) and
offers the profiling, trend and forecasting jobs that analysts run on it.

Layout:
    functions/  Column expressions (cleaning, keys, binning).
    sources/    Readers and writers: tables, delimited report files, CSV exports.
    operators/  Generic DataFrame -> DataFrame building blocks.
    plans/      The well-production jobs composed from the operators.
    streaming/  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
