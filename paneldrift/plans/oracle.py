"""Reference SQL for DuckDB stating what each job returns, over the raw tables as views.

The feature build and the drift samples are shared CTE fragments; each job's own file holds its
final SELECT, preceded by CTEs of its own when it starts with a ``-- ctes`` line. The text is a
test of the Spark jobs, kept beside them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
FRAGMENTS = ("panel_ctes", "drift_samples_ctes", "report_ctes")
OWN_CTES = "-- ctes"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def shared_ctes() -> str:
    return ",\n".join(_read(f) for f in FRAGMENTS)


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    ctes = shared_ctes()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        name = path.stem
        if name in FRAGMENTS:
            continue
        body = path.read_text().strip()
        if body.startswith(OWN_CTES):
            # The file adds CTEs of its own after the shared ones, then its SELECT.
            body = ",\n" + body[len(OWN_CTES):].lstrip()
        out[name] = f"WITH {ctes}\n{body}"
    return out
