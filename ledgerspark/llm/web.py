"""Spark column expressions for parsing URLs and HTML."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches scripts, styles, comments, tags and character references.
_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"
)
_DECLARED_LANGUAGE_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z.

    Returns an empty string if the URL is null or lacks ``://``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def strip_markup(html: Column) -> Column:
    """Replace each piece of HTML markup with a space."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Extract the primary language code from the ``<html lang>`` attribute; empty if absent."""
    return F.lower(F.regexp_extract(html, _DECLARED_LANGUAGE_PATTERN, 1))
