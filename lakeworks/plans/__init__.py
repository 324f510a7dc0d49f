"""Whole jobs over named tables.  Every public job takes ``(spark, data_dir)``."""
