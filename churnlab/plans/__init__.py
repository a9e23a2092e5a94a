"""Jobs: read the warehouse tables below a folder and compose operators.

Every job takes ``(spark, tables_dir, ...)`` and returns a DataFrame (or, for
write jobs, the path it wrote).  Operators stay pure DataFrame functions.
"""
