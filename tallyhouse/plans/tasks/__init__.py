"""Todo analytics: descriptions, lists and completion times."""
