"""Data import and export between the warehouse and external systems: CSV files and relational databases."""
