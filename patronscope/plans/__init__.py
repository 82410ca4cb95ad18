"""Scheduled and manually triggered jobs, composed of operators and sources."""
