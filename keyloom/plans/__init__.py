"""Whole jobs over the project tables; each returns its result as a DataFrame."""
