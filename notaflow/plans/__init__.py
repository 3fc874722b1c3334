"""Jobs wired to a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""
