"""The main product KPIs and the time series for the dashboard charts.

``today`` is the report date. That day is incomplete, so rows dated on or after it are always excluded.
"""
