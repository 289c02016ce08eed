"""Jobs: each reads the feed tables from a data folder and returns a DataFrame.

Every job function takes ``(spark, data_dir)`` plus keyword parameters whose
defaults are the early-warning settings, so a scheduler can call any of them
directly.
"""
