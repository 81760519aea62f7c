"""Jobs: each reads the input tables of a data folder and returns or writes a result."""
