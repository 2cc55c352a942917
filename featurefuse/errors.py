"""Exceptions raised for invalid job inputs or configuration."""


class FeatureFuseError(Exception):
    """Base class for all errors that the caller can fix."""


class MissingInputError(FeatureFuseError, FileNotFoundError):
    """A table, corpus or saved model does not exist at the given path."""


class SchemaError(FeatureFuseError, ValueError):
    """A table is missing a required column."""


class DataError(FeatureFuseError, ValueError):
    """A table's data is invalid or insufficient for the job."""


class UnreadableMediaError(FeatureFuseError, ValueError):
    """A file cannot be decoded as an image or audio recording."""


class StorageError(FeatureFuseError, OSError):
    """A location cannot safely be written to."""
