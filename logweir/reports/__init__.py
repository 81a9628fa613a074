"""Reports on the lake's tables. Each is a function from DataFrames to a DataFrame."""
