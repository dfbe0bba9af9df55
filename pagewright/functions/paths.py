"""Lexical path expressions: segments, normalization and confinement.

Paths are never resolved on a disk. A path is split on '/', empty and '.'
segments are dropped and '..' removes the previous segment; climbing above
the root, or starting with '/', leaves the root, which the expressions
report as NULL so an outside candidate can never match a file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def empty_strings() -> Column:
    """An empty array<string> literal."""
    return F.array().cast(T.ArrayType(T.StringType()))


def strip_slashes(col: Column) -> Column:
    """Python's path.strip('/'): remove every leading and trailing slash."""
    return F.regexp_replace(col, "^/+|/+\\z", "")


def outer_segments(col: Column) -> Column:
    """Segments of the path with outer slashes removed (at least one, maybe '')."""
    return F.split(strip_slashes(col), "/", -1)


def _fold_segments(segments: Column) -> Column:
    """Stack of kept segments, or NULL once '..' climbs above the root."""
    def step(stack: Column, seg: Column) -> Column:
        return (
            F.when(stack.isNull(), stack)
            .when((seg == "") | (seg == "."), stack)
            .when(
                seg == "..",
                F.when(F.size(stack) == 0, F.lit(None).cast(T.ArrayType(T.StringType())))
                .otherwise(F.slice(stack, 1, F.size(stack) - 1)),
            )
            .otherwise(F.array_append(stack, seg))
        )

    return F.aggregate(segments, empty_strings(), step)


def normalize_relative(col: Column) -> Column:
    """Normalized relative path, '' for the root itself, NULL when outside the root.

    A leading '/' makes the path absolute, which is outside. Paths without a
    '..' segment (nearly all) only need their empty and '.' segments dropped,
    a linear filter; the stack fold runs only when '..' occurs.
    """
    segs = F.split(col, "/", -1)
    kept = F.filter(segs, lambda seg: (seg != "") & (seg != "."))
    return (
        F.when(F.startswith(col, F.lit("/")), F.lit(None).cast("string"))
        .when(F.array_contains(segs, ".."), F.array_join(_fold_segments(segs), "/"))
        .otherwise(F.array_join(kept, "/"))
    )


def parent_folder(col: Column) -> Column:
    """Folder part of a relative file path ('' for a file at the root)."""
    return F.regexp_extract(col, "(?s)^(.*)/[^/]*\\z", 1)


def last_segment(col: Column) -> Column:
    return F.element_at(F.split(col, "/", -1), -1)


def collapse_slashes(col: Column) -> Column:
    return F.regexp_replace(col, "/{2,}", "/")


def ancestor_folders(col: Column) -> Column:
    """Every proper ancestor folder of a relative path, nearest last, root excluded."""
    segs = F.split(col, "/", -1)
    n = F.size(segs)
    return F.when(n <= 1, empty_strings()).otherwise(
        F.transform(F.sequence(F.lit(1), n - 1), lambda k: F.array_join(F.slice(segs, 1, k), "/"))
    )


def indices(n: Column) -> Column:
    """0, 1, ..., n-1 as an array; empty for n <= 0 (sequence(0, -1) would count down)."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast(T.ArrayType(T.IntegerType())))
