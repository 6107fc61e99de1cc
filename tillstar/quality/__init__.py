"""Source data profiling and data quality checks for incoming feeds and the warehouse."""
