"""Workforce reporting over staff, departments, job history and work locations."""
