"""Analyses of page histories and links. Each takes DataFrames and returns a DataFrame."""
