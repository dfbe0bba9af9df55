"""Column expressions shared by the jobs."""

from pagewright.functions.clients import client_key
from pagewright.functions.paths import (
    ancestor_folders,
    collapse_slashes,
    last_segment,
    normalize_relative,
    outer_segments,
    parent_folder,
    strip_slashes,
)
from pagewright.functions.text import (
    decode_utf8,
    html_escape,
    normalize_newlines,
    py_splitlines,
    py_strip,
)

__all__ = [
    "ancestor_folders", "client_key", "collapse_slashes", "decode_utf8", "html_escape",
    "outer_segments", "parent_folder", "py_splitlines", "py_strip", "strip_slashes",
]
