"""Column expressions shared by the reports; all built from pyspark.sql.functions."""
