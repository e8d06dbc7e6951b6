"""Repeatable uniform draws keyed on a row's stable key.

``u(salt, key)`` is the first 8 hex digits of md5(salt + ':' + seed + ':' + key)
read as an unsigned integer and divided by 2^32. It depends only on the key, so a
split, sample or fold is the same on every run and under any partitioning, and
rows stored twice under one key always land on the same side. Each use has its own
salt so the draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SALT = "split"
SAMPLE_SALT = "sample"
FOLD_SALT = "fold"


def uniform(salt: str, key: Column, seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def post_key(post_id: Column, oid: Column) -> Column:
    """The draw key of a stored post: its post id, or its store id when that is null."""
    return F.coalesce(post_id, oid)
