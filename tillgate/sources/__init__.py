"""Readers that load tables, documents, archives and service responses into DataFrames."""
