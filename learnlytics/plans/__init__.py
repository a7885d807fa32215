"""Ready-to-run analyses: each function takes a session and the folder of
input tables and returns a DataFrame. The job functions also write their
result tables."""
