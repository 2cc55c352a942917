"""Customer, face and voice features, models and biometric-gated recommendations on Apache Spark."""

__version__ = "0.1.0"
