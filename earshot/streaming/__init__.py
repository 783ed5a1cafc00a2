"""Structured Streaming jobs.

By default a job processes all available data and stops; with ``live=True`` it keeps running.
In both modes it resumes from its checkpoints, which are stored in the warehouse by default.
"""
