"""Structured Streaming versions of the batch jobs, with identical output even across restarts."""
