"""Spark runtime utilities shared by all jobs: scratch storage, size checks and concurrency."""
