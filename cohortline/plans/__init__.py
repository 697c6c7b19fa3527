"""Ready-made queries. Each takes a session and a table folder and returns a DataFrame.

A query that stores something takes an optional place for it and otherwise uses a fresh path in the
shared folder. The ``_SQL`` constant beside a query states the same result independently, in DuckDB's
dialect over the folder's tables; the tests hold the two against each other.
"""
