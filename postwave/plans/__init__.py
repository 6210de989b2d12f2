"""End-to-end batch jobs.  Each takes a session and the folder holding the
input tables (``<table>.parquet``) and returns the result DataFrame."""
