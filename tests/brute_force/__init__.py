"""Row-by-row reference implementations of the jobs in plain Python, used to verify the Spark code."""
