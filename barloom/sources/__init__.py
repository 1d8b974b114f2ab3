"""Storage I/O: table directories, vendor files, the store and scratch space."""
