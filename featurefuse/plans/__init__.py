"""End-to-end jobs that combine operators and models and write results to the given paths."""
