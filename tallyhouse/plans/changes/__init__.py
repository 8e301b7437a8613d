"""Batch jobs that apply the change feeds (CDC) to stored tables.

Each job keeps its tables in a ``target`` directory, initialized from the source's app tables. A run
writes only the data affected by its changes. Duplicate or superseded changes have no effect.
"""
