"""Jobs that write data for downstream consumers: summary tables, read-optimized file layouts and exports."""
