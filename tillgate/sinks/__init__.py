"""Output sinks: overwritten tables, atomic tables and ordered text files."""
