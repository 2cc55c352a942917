"""Column expressions that extract components of slash-separated file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurefuse.functions.text import ascii_lower


def file_name(path: Column) -> Column:
    """Return the base name: the text after the last slash."""
    return F.substring_index(path, "/", -1)


def extension(path: Column) -> Column:
    """Return the lowercase file extension without the dot, or null if there is none."""
    name = file_name(path)
    return F.when(name.contains("."), ascii_lower(F.substring_index(name, ".", -1)))


def parent_folder(path: Column) -> Column:
    """Return the name of the parent directory, or an empty string if there is none."""
    return F.split_part(path, F.lit("/"), F.lit(-2))
