"""Read-only reports and statistics. Each takes DataFrames and returns a DataFrame.

`rows` is always a table of stored associations with `dataset`, `study`, `layout` and the standard
columns, such as `Lake.associations()`.
"""
