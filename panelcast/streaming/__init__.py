"""Structured Streaming jobs.

Each job incrementally processes the files added to its input table since its last run in the same
workspace, then updates and returns its output table. Jobs can be scheduled or restarted after an
interruption. No watermarks are used, because reports can arrive years late and must still count.
"""
