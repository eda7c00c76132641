"""Reading source tables and delivered files, and writing layer tables."""
