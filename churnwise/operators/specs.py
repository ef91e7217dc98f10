"""SQL statements that state what each query returns, for cross-checking.

Each ``sql/<name>.sql`` file is one SELECT over the landing tables
(``members``, ``subscriptions``, ``workouts``) and over other statements it
names on a leading ``-- uses: a, b`` line. ``statement(name)`` inlines those as
common table expressions, giving one self-contained query that runs on DuckDB
(or any engine with the same date functions). They use direct range
predicates, not the month expansion of the Spark operators, so the two are
independent statements of the same result.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


@lru_cache(maxsize=None)
def _source(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: tuple[str, ...] = ()
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = tuple(u.strip() for u in line[len("-- uses:") :].split(",") if u.strip())
        else:
            body.append(line)
    return uses, "\n".join(body).strip()


def names() -> list[str]:
    """Queries that have a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Self-contained SQL for query ``name``."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cycle in SQL dependencies: {' -> '.join(stack + (n,))}")
        for dep in _source(n)[0]:
            visit(dep, stack + (n,))
        order.append(n)

    visit(name, ())
    ctes = [f"{n} AS (\n{_source(n)[1]}\n)" for n in order[:-1]]
    body = _source(name)[1]
    return (f"WITH {', '.join(ctes)}\n{body}") if ctes else body
