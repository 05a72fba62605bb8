"""Data marts aggregated from the retail fact table."""
