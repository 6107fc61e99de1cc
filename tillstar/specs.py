"""Reference implementations of the queries, written as plain DuckDB SQL over the input tables.

Each package keeps these in its ``sql`` folder, one file per result. They share no code with the Spark
jobs, so tests can compare the two independently. ``{{name}}`` in a file inlines another file as a subquery.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    return name in _FILES


def spec_sql(name: str) -> str:
    """Return a spec as a self-contained SQL statement, expanding includes recursively."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)}}", lambda match: f"(\n{spec_sql(match[1])})", template)
