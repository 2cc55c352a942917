"""The face, voice and product models."""
