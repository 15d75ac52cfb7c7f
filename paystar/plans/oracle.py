"""Reference SQL of the queries, for DuckDB over the input tables.

Each query's SQL lives in ``sql/<query>.sql`` beside this module and states what
the query returns in plain SQL, independent of the Spark plan.  A file may begin
with ``-- include: <name>`` lines naming shared common table expressions from
``sql/<name>.sql``; they are placed in front of its own ``WITH`` list.
"""

from __future__ import annotations

from importlib import resources

_INCLUDE = "-- include:"


def _read(name: str) -> str:
    return resources.files("paystar.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def load_sql(name: str) -> str:
    """The SQL of ``name`` with its shared expressions included."""
    text = _read(name)
    includes = [line[len(_INCLUDE):].strip() for line in text.splitlines() if line.startswith(_INCLUDE)]
    body = "\n".join(line for line in text.splitlines() if not line.startswith(_INCLUDE)).strip()
    if not includes:
        return body
    shared = ",\n".join(_read(i).strip() for i in includes)
    if body[:4].upper() == "WITH":
        return "WITH " + shared + ",\n" + body[4:].lstrip()
    return "WITH " + shared + "\n" + body


def oracle_queries() -> dict[str, str]:
    """Every query with reference SQL, by name."""
    folder = resources.files("paystar.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
    return {n: load_sql(n) for n in names}
