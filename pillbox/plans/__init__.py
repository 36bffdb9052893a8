"""Jobs: read the stored tables of a folder, run the operators, return a DataFrame."""
