"""Readers that load landing tables, folder trees, log lines, pages and file contents into DataFrames."""
