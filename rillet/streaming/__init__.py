"""Micro-batch runners and the streaming forms of the jobs."""
