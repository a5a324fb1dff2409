"""Runnable jobs that take input and output locations, apply operators and write the results."""
