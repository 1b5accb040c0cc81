"""Reading source tables and writing the raw and warehouse layers."""
