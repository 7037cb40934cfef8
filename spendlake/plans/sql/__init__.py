"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file computes one job's result from the billing tables registered as
views under their own names.  The SQL is written independently of the Spark
code (it parses JSON with DuckDB's functions), so comparing both checks the
parsing and the semantics.  It serves as a specification and as a test
oracle; the jobs themselves never run it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this folder; ``{{name}}`` includes another file."""
    text = (_HERE / f"{name}.sql").read_text()
    for other in sorted(p.stem for p in _HERE.glob("*.sql")):
        token = "{{" + other + "}}"
        if token in text:
            text = text.replace(token, "(" + load(other) + ")")
    return text


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
