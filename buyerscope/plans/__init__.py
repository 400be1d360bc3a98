"""The batch jobs.

Each takes a session and the folder of raw tables and returns its result. Jobs that store
tables also take ``output_dir``; without one they write to a scratch folder that lasts as long
as the application. The ``*_sql`` modules state the same results in plain DuckDB SQL for testing.
"""
