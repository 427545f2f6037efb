"""Table definitions, readers for operational extracts, and table storage and publishing."""
