"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each ``*_sql`` module implements the queries of its matching Spark module in plain DuckDB SQL, as an
independent reference that the tests compare the Spark results against.
"""
