"""Column-level helpers: the price rule's steps, display formats and cash-flow math.

Each helper returns a :class:`pyspark.sql.Column` built from built-in
functions, so it compiles into Spark's generated code instead of calling Python.
"""
