"""Sales reports built directly from the order system's source tables."""
