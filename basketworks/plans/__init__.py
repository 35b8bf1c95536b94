"""Reports: functions of (spark, data_dir) that read a data directory and return a DataFrame.

Each report module has a matching `_sql` module that reimplements its reports in DuckDB SQL as an independent check.
"""
