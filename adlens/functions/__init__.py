"""Column-expression helpers: everything here builds ``pyspark.sql.Column``
objects, so the work stays inside Spark's generated code."""
