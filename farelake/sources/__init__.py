"""Data sources and sinks: input datasets, the landing zone and catalog tables."""
