"""Jobs: each function takes (spark, base) and returns the DataFrame a data team reads."""
