"""Per-row NumPy helpers that the image and audio operators call inside Spark tasks."""
