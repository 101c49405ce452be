"""The batch jobs: summarize, train, export and infer."""
