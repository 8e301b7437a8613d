"""Engagement analytics over the app's full history: trends, cohorts and usage patterns."""
