"""Data quality checks for source files and loaded data, and reports on the impact of cleaning."""
