"""Toll ETL job: consolidate three files covering the same passages into one nine-field file."""
