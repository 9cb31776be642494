"""The models and reports, as functions from DataFrames to a DataFrame.

They trigger no action and know no
paths: callers pass the input DataFrames, and the result stays a lazy logical plan.
"""
