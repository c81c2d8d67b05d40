"""External I/O: table directories, listing files, databases, services and scratch storage."""
