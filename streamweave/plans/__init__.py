"""Jobs over a folder of input tables. Each takes (spark, data_dir) and returns a DataFrame."""
