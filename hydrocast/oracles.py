"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each ``<job>.sql`` file sits in a ``sql`` folder beside the module that
implements the job and reads the input tables as views named after them.
Tests run the file in DuckDB over the same Parquet tables and compare.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def load_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_ROOT.glob("*/sql/*.sql"))}


ORACLES = load_oracles()
