"""Reference SQL for DuckDB stating what each query returns, used by the tests.

Each query's SQL lives in its own ``.sql`` file named for the query.  The
shared steps (current, latest, scaled, consolidated and curated lines) are
common table expressions in ``steps.sql``; a query's SQL is that list
followed by the query's own expressions and final SELECT.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def compose(body: str) -> str:
    """Prefix a query body with the shared steps as one WITH clause."""
    steps = _strip_comments((HERE / "steps.sql").read_text())
    body = _strip_comments(body)
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH\n{steps}{joiner}{body}"


def oracle_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL."""
    return {p.stem: compose(p.read_text()) for p in sorted(HERE.glob("*.sql")) if p.stem != "steps"}
