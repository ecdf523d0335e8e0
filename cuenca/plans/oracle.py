"""Plain-SQL statements of what each job returns, for DuckDB or any SQL
engine with the raw tables registered as views under their names.

They are written independently of the Spark code and serve as its test
oracle; each file in ``sql/`` is named after the job it states.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every job that has one."""
    folder = resources.files("cuenca.plans") / "sql"
    return {f.name[:-4]: f.read_text(encoding="utf-8")
            for f in folder.iterdir() if f.name.endswith(".sql")}
