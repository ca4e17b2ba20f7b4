"""Dashboard aggregations as functions from DataFrames to DataFrames."""
