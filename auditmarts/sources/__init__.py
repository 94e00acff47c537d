"""Storage I/O for source tables, files, databases and published tables."""
