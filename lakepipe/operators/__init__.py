"""Reusable DataFrame transformations for the extract, transform and load jobs."""
