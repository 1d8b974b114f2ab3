"""Jobs that modify a store. Each is idempotent and can be rerun after an interruption."""
