"""Data quality jobs: constraint checks, profiling, reconciliation, staging validation and alerts."""
