"""Identifiers carried in a media request path and query string.

A media path looks like
``/<account>/<origin>/slices/<3 hex>/<owner: 32 hex>/<video: 32 hex>/<profile><8 hex>.<ts|m4f>``.
All extraction is by built-in regular expressions; case is always kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text after the first "/slices", up to the next "/slices" or the end.
SLICES_PART = r"(?s)/slices(.*?)(?=/slices|\z)"
# Owner id and video id: the first "/<32 hex>/<32 hex>/" in that text.
ID_PAIR = r"/([0-9a-fA-F]{32})/([0-9a-fA-F]{32})/"
# Media file name: profile, then 8 upper-case hex digits, then .ts or .m4f.
MEDIA_FILE = r"/([^/]*)([0-9A-F]{8})\.(?:ts|m4f)\z"
# Playback session: the first pbs parameter of the query string.
SESSION_PARAM = r"(?:^|&)pbs=([^&]*)"


def _slices_part(path: Column) -> Column:
    return F.regexp_extract(path, SLICES_PART, 1)


def owner_id(path: Column) -> Column:
    """First id of the 32-hex pair after ``/slices``; ``''`` when absent."""
    return F.coalesce(F.regexp_extract(_slices_part(path), ID_PAIR, 1), F.lit(""))


def video_id(path: Column) -> Column:
    """Second id of the 32-hex pair after ``/slices``; ``''`` when absent."""
    return F.coalesce(F.regexp_extract(_slices_part(path), ID_PAIR, 2), F.lit(""))


def profile_id(path: Column) -> Column:
    """Rendition name before the segment number; null for non-media paths."""
    return F.when(path.rlike(MEDIA_FILE), F.regexp_extract(path, MEDIA_FILE, 1))


def segment_id(path: Column) -> Column:
    """The 8 hex digits of the media segment; null for non-media paths."""
    return F.when(path.rlike(MEDIA_FILE), F.regexp_extract(path, MEDIA_FILE, 2))


def session_id(query: Column) -> Column:
    """Value of the first ``pbs`` parameter; null when absent or empty."""
    return F.nullif(F.regexp_extract(query, SESSION_PARAM, 1), F.lit(""))
