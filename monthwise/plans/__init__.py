"""The named jobs. Each public job takes ``(spark, base_dir, ...)`` and returns
a DataFrame; the DataFrame-level building blocks take DataFrames."""
