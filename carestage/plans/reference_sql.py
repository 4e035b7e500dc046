"""Reference SQL for the jobs, used to cross-check them on an SQL engine.

Each ``<job>.sql`` file beside the job modules states, in plain SQL over the
landed tables, what the job returns.  A file may begin with a line
``-- uses: a, b`` naming other reference queries it reads; :func:`reference_sql`
expands those as common table expressions, so every returned statement runs
on its own against views named after the landed tables.
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def _text(name: str) -> str:
    return (resources.files("carestage.plans") / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs that carry reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files("carestage.plans").iterdir()
        if p.name.endswith(".sql")
    )


def _deps(name: str) -> list[str]:
    m = _USES.search(_text(name))
    return [d.strip() for d in m.group(1).split(",")] if m else []


def reference_sql(name: str) -> str:
    """The self-contained reference statement for job ``name``."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(n):
            if d not in order:
                visit(d)
                order.append(d)

    visit(name)
    body = _strip_comments(_text(name)).rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip_comments(_text(d)).rstrip(';')}\n)" for d in order)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def _strip_comments(sql: str) -> str:
    lines = sql.strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines).strip()


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in available()}
