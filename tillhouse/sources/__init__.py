"""I/O for input tables, folders, scratch space, versioned tables and serving databases."""
