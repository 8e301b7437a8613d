"""Data quality reports. All are read-only, and most return no rows for clean input."""
