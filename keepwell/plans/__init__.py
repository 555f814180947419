"""The warehouse jobs of each business domain, composed from the operators.

Every ``run_*`` function takes a session and the folder holding the source
tables (one ``<table>.parquet`` per table) and returns the job's result as a
DataFrame. The other functions take and return DataFrames.
"""
