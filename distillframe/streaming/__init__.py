"""Structured Streaming versions of the batch jobs, and monitors for running jobs."""
