"""Lightweight models trained on the fact table."""
