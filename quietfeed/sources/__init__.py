"""Readers: the raw run table, JSON export folders, lookup files, workbooks."""
