"""Readers and writers for landed files, cleaned folders, tables and archives."""
