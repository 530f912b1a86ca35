"""Sales reports over the star schema.

Each `.sql` file here reimplements the report of the same name in DuckDB SQL, as a cross-check.
"""
