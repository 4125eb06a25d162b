"""Batch jobs, which take input and output paths, and reports, which take a folder of tables.

Each ``*_sql`` module implements its sibling module's reports in DuckDB SQL. The tests compare the two.
"""
