"""The well-production jobs, composed from the generic operators.

Every public job takes ``(spark, data_dir)`` and returns a DataFrame; the
input tables are read from ``data_dir``.
"""
