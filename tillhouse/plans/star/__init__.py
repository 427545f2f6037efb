"""Reports on the star schema.

Each report reads the archive in the data directory, or the star schema loaded under ``warehouse`` if provided.
"""
