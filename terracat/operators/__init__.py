"""Reusable DataFrame operators; each takes DataFrames and parameters and
returns a DataFrame that Spark plans as a whole."""
