"""Named jobs over a data folder.

Each job takes ``(spark, data_dir)`` and optional parameters, reads the
project's tables as ``<data_dir>/<table>.parquet`` and returns its result as a
DataFrame.  Jobs with a storage step take the target location as a parameter.
"""
