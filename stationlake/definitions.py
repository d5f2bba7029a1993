"""Reference implementations of the queries in DuckDB SQL.

The statements are stored in the ``sql`` directory next to each query's code and reference export tables by name.
They favour clarity over performance, and the tests compare the Spark jobs against them. Within a statement,
``${name}`` expands to the named statement as a subquery.
"""

from __future__ import annotations

from pathlib import Path
from string import Template


def get_definition(name: str) -> str:
    """Return the SQL statement ``name`` with all subquery placeholders expanded."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: f"(\n{get_definition(ref)})" for ref in template.get_identifiers()}
    )
