"""Jobs over a folder of tables: each loads its tables, picks its parameters and returns a DataFrame."""
