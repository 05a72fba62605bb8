"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value."""
