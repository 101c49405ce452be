"""Spark jobs for distilling a large summarization model into a small one."""

__version__ = "0.1.0"
