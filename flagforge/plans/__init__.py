"""End-to-end jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. Where the result can be
stated in plain SQL, a DuckDB query over the same tables (registered as views under their
table names) sits beside the job as a ``*_SQL`` constant; the tests compare the two.
"""
