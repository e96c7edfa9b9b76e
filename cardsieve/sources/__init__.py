"""Reading and writing: export files, the raw zone, published tables and the warehouse."""
