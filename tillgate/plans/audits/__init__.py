"""Data quality audits that show where a retail load would drop, duplicate or mislabel rows."""
