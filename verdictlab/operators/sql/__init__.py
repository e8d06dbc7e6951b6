"""DuckDB statements of what the exact jobs return, used to test them.

Each ``<job>.sql`` file states the result of the job of that name over views named
like the stored tables. A statement may embed another one as a subquery with
``{{name}}``; the placeholder is replaced by ``(<statement of name>)``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")
# Statements that only serve as building blocks of others.
_PARTS = {"latest_lookups", "cleaned_posts", "candidates", "document_words", "balanced", "nb_model", "kept_words", "word_rewrites"}


@cache
def statement(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + statement(m.group(1)).rstrip().rstrip(";") + ")", text)


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _PARTS)
