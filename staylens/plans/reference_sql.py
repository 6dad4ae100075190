"""Independent DuckDB statements of what queries return, used to test the Spark plans.

Each ``sql/<name>.sql`` file continues the WITH clause of ``sql/common.sql``,
which stages the inputs and builds the geography and both facts in DuckDB's
dialect. The statements run over the input tables registered as views under
their own names.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("staylens.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for ``name``."""
    body = _read(name)
    return _read("common") + "\n" + body


def reference_prelude() -> str:
    """The shared WITH clause, for statements kept elsewhere."""
    return _read("common")


def reference_names() -> list[str]:
    """Names of all statements."""
    folder = resources.files("staylens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "common.sql")
