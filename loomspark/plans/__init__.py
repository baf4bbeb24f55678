"""Named jobs over the raw tables.

Each public function takes ``(spark, base)`` where ``base`` is the folder that
holds the tables as ``<name>.parquet``, and returns a DataFrame.
"""
