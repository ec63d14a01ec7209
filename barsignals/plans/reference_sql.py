"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each `<job>.sql` file beside this module computes what the job of the same
name returns, over views named like the tables. A file can splice in
another where it says `{name}`; building blocks that are not jobs
(`decoded_prices`, `decoded_stats`, `price_batches`, `quote_checks`) are not returned.
Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
# Building blocks, not jobs of their own.
_PARTS = {"decoded_prices", "decoded_stats", "price_batches", "quote_checks"}


def _expand(text: str, parts: dict[str, str]) -> str:
    for name, body in parts.items():
        text = text.replace("{" + name + "}", body)
    return text


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL."""
    files = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    for _ in range(4):
        files = {k: _expand(v, files) for k, v in files.items()}
    return {k: v for k, v in files.items() if k not in _PARTS}
