"""Jobs that load and maintain tables. All are idempotent and safe to rerun after an interruption."""
