"""Surrogate keys and fingerprints for change detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: str) -> Column:
    """Return an MD5 hex digest of the given columns.

    Values are length-prefixed to keep column boundaries unambiguous, and null is encoded
    differently from any string.
    """
    values = [F.col(name).cast("string") for name in columns]
    fields = [
        F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-"))
        for text in values
    ]
    return F.md5(F.concat(*fields))


def title_slug(title: Column | str) -> Column:
    """Return a podcast's social media slug: the lowercase title with spaces as underscores."""
    return F.replace(F.lower(title), F.lit(" "), F.lit("_"))


def in_holdout(hex_digest: Column | str) -> Column:
    """Flag a deterministic 20% holdout: digests whose four-digit hex prefix is divisible by 5."""
    return F.conv(F.substring(hex_digest, 1, 4), 16, 10).cast("int") % 5 == 0
