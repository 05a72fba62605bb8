"""Retail ETL: load point-of-sale transactions into the staging table, fact table and mart."""
