"""Ready-made queries: each takes a session and a folder of input tables, runs one job and returns its result.

They use the dates and keys in :mod:`billherald.queries.example`, and write under the session's shared folder.
Beside most of them lies a ``.sql`` file that states the same result in DuckDB's dialect, for the tests.
"""
