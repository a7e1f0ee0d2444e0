"""End-to-end jobs of ``(spark, folder)`` over one data folder.

Sibling ``*_sql`` modules state in plain SQL what the jobs compute; tests
run them in DuckDB over the same tables and compare.
"""
