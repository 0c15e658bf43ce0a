"""DuckDB statements that state what each query returns, used as independent checks.

Each ``<name>.sql`` beside the query's code is a full statement over the views
``trades``, ``swaps``, ``candle_pages`` and ``token_first_trades``. A statement
may start ``WITH {enriched_rows}``; that marker is replaced with the shared steps
in ``operators/enriched_rows.sql``.
"""

from __future__ import annotations

from pathlib import Path

ROOT = Path(__file__).resolve().parent
SHARED = "{enriched_rows}"


def _find(name: str) -> Path | None:
    for path in ROOT.rglob(f"{name}.sql"):
        return path
    return None


def oracle_names() -> list[str]:
    return sorted(p.stem for p in ROOT.rglob("*.sql") if p.stem != "enriched_rows")


def starts_from_normalized_swaps(name: str) -> bool:
    """Whether the statement also reads the view ``norm``, which holds the result of ``normalize_swaps``."""
    return SHARED in _find(name).read_text()
