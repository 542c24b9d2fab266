"""End-to-end jobs over a folder of stored tables."""
