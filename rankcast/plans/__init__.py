"""Jobs: each reads the input tables from a data folder, composes operators,
performs the job's writes, and returns its result as a DataFrame."""
