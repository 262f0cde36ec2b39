"""Data marts built from the cleaned trips: revenue, ridership and zones."""
