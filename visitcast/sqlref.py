"""Reference SQL kept beside the code it describes.

Each ``<name>.sql`` file states, in plain SQL over the input tables, what
the query ``name`` returns.  The test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """All reference SQL of the package, by query name."""
    from visitcast.plans import jobs_reference, reports_reference

    out = {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
    out.update(reports_reference.REFERENCE_SQL)
    out.update(jobs_reference.REFERENCE_SQL)
    return out
