"""Shared HTTP constants and helpers for the order service's logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a key that is missing from a response.
NOT_AVAILABLE = "N/A"
TOO_MANY_REQUESTS = 429


def is_success() -> Column:
    """Return whether `http_status` is 2xx. A timeout has a null status and counts as a failure."""
    status = F.col("http_status")
    return status.isNotNull() & status.between(200, 299)
