"""The jobs, by subject. They take DataFrames, paths and parameters."""
