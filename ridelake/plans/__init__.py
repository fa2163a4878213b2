"""Jobs: each reads its tables from a data folder, builds one plan and returns a DataFrame."""
