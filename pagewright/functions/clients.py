"""The client key of a logged request or login attempt."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagewright.functions.text import py_strip


def client_key(forwarded_for: Column | str = "forwarded_for", peer: Column | str = "peer") -> Column:
    """First comma-separated part of a non-empty forwarded-for header, stripped
    of Unicode whitespace (it may end up ''); else the peer; else 'unknown'."""
    ff = F.col(forwarded_for) if isinstance(forwarded_for, str) else forwarded_for
    pr = F.col(peer) if isinstance(peer, str) else peer
    first = py_strip(F.substring_index(ff, ",", 1))
    return (
        F.when(ff.isNotNull() & (ff != ""), first)
        .when(pr.isNotNull(), pr)
        .otherwise(F.lit("unknown"))
    )
