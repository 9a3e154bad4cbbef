"""Predefined reports over a directory of input tables. Each report is a function of ``(spark, data_dir)``.

A report module's ``*_sql`` counterpart computes the same results in plain DuckDB SQL. These queries
deliberately ignore scalability so that tests can use them as independent reference implementations.
"""
