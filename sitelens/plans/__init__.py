"""Jobs: each ``run_*`` function takes a session and the folder of input tables and returns a DataFrame.

SQL constants beside them state the same results for DuckDB over the raw
tables; the test suite compares the two.
"""
