"""URL and HTTP status helpers for the fetch logs. A null status means the connection failed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index


def is_successful_response(status: Column) -> Column:
    """Check whether the server responded with a non-error status."""
    return status < 400


def is_complete_download(status: Column) -> Column:
    """Check for a full download (200), excluding Partial Content (206) and Not Modified (304)."""
    return status == 200


def file_name(url: Column) -> Column:
    """Extract the file name: the text after the last slash."""
    return substring_index(url, "/", -1)


def extract_origin(url: Column) -> Column:
    """Extract the scheme and host: the text before the third slash."""
    return substring_index(url, "/", 3)
