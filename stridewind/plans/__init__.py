"""Job definitions, organised by domain.

In each package, the modules define DataFrame transformations, ``queries`` runs them on a folder of
recorded tables, and ``sql`` provides equivalent DuckDB queries that the tests use as a reference.
"""
