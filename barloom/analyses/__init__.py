"""Trading statistics. Bars are aggregated to daily rows before any shuffle, and later steps use those rows."""
