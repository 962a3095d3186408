"""Jobs over a folder of input tables.  Each job takes ``(spark, data_dir)`` plus
keyword parameters and returns a lazy DataFrame (or publishes and returns the table)."""
