"""Retail warehouse loads and toll file consolidation on Apache Spark."""
