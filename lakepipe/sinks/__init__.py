"""Sinks: tables with atomic commits, small state documents, CSV exports and raw files."""
