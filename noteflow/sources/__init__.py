"""Readers with fixed schemas, and the writers of logs, notebooks and job tables."""
