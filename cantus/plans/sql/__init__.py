"""Reference SQL of the queries whose result plain SQL can state, one file per query.

Each ``<name>.sql`` computes what the job of the same name computes, over tables
registered as views under their own names (``lyrics``, ``song_vectors``,
``stored_neighbors``, ``song_requests``). The tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file here."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
