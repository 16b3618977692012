"""Reference SQL for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file computes the named query's result over the
stored tables, registered as views under their table names, in DuckDB's
dialect. The statements are written from the definitions of the results,
independently of the Spark plans, so comparing the two checks both.
"""

from __future__ import annotations

from importlib import resources


def oracle_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- with:"):
            return [n.strip() for n in line[len("-- with:"):].split(",") if n.strip()]
    return []


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def oracle(name: str) -> str:
    """The statement for ``name``; results it builds on (a ``-- with:`` line
    naming other oracles) are inlined as common table expressions."""
    text = _raw(name)
    deps: list[str] = []

    def collect(n: str) -> None:
        for d in _uses(_raw(n)):
            collect(d)
            if d not in deps:
                deps.append(d)

    collect(name)
    if not deps:
        return text
    ctes = ",\n".join(f"{d} AS (\n{_inline(d)}\n)" for d in deps)
    body = _body(text)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def _inline(name: str) -> str:
    # Dependencies are hoisted to the top level, so inline only the body.
    return _body(_raw(name))


def all_oracles() -> dict[str, str]:
    return {n: oracle(n) for n in oracle_names()}
