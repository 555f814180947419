"""Table operators: each takes DataFrames (and column names) and returns a DataFrame.

Operators neither read the clock nor write; times arrive as arguments and only
the sinks in ``keepwell.sources`` write.
"""
