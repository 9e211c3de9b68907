"""Reference DuckDB SQL implementations of the queries with their default settings.

The statements favour clarity over speed, and the tests validate the Spark jobs against them. Each
file is one ``SELECT`` over the input tables. A first line ``-- uses: a, b`` declares dependencies on
other files, whose results can then be referenced by name. An uppercase macro call ``NAME(x, y)``
expands to ``macros/name.sql``, with ``x`` and ``y`` substituted for ``$1`` and ``$2``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_MACRO_CALL = re.compile(r"\b([A-Z_]+)\(([\w., ]+)\)")


def build_statement(name: str) -> str:
    """Build the complete SQL statement for a file, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_ctes(name: str, parts: dict[str, str]) -> None:
    if name in parts:
        return
    sql = _read_sql_file(name)
    if uses_match := re.match(r"-- uses: (.+)", sql):
        for dependency in uses_match[1].split(", "):
            _collect_ctes(dependency, parts)
    parts[name] = _MACRO_CALL.sub(_expand_macro, sql)


def _expand_macro(call: re.Match) -> str:
    arguments = call[2].split(", ")
    template = _read_sql_file(f"macros/{call[1].lower()}")
    rendered = re.sub(
        r"\$(\d)", lambda placeholder: arguments[int(placeholder[1]) - 1], template
    )
    return f"({_MACRO_CALL.sub(_expand_macro, rendered).rstrip()})"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
