"""Readers and writers for raw folders, JSON documents, pair CSV files and stored tables."""
