"""End-to-end jobs built from the operators.

Each job takes DataFrames or table names; the functions taking
``(spark, root)`` run a job over the tables of a dataset folder, where
``root`` holds one ``<table>.parquet`` per table.
"""
