"""Report jobs that read the input tables and return a DataFrame without writing output tables."""
