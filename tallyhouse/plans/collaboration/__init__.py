"""Collaboration analytics based on the todos that users create on other users' lists."""
