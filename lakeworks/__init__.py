"""lakeworks: data-lake and event-processing jobs written as Spark DataFrame plans.

Sub-packages:

* ``sources``   - readers and writers (tables, delimited text, CSV, Markdown corpora,
  Parquet footers, versioned snapshots).
* ``functions`` - Column-expression helpers (tagged item JSON, ISO instants, calendar
  columns, path normalisation, string similarity).
* ``operators`` - DataFrame-in, DataFrame-out building blocks grouped by domain.
* ``plans``     - whole jobs over named tables: each takes ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs with checkpoints and replay-safe sinks.
"""

__version__ = "0.1.0"
