"""Readers for the stored tables, uploaded CSV files, scoring requests and synthetic rows."""
