"""Transformations: every operator takes DataFrames and parameters and returns a DataFrame."""
