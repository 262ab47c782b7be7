"""The loan jobs, each a function of DataFrames returning a DataFrame."""
