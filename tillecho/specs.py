"""Reference DuckDB SQL for the plans' results, serving as documentation that the tests can run.

Each `<name>.sql` in a `sql` folder defines the relation `<name>` in terms of the stored tables and other
such relations. `FROM step(source)` expands the definition `step` with `source` substituted for `input_rows`.
The SQL is written as simply as possible and shares no code with the plans.
"""

from __future__ import annotations

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)(?:\((\w+)\))?")


def load_sql_specs(*extra_folders: Path) -> dict[str, str]:
    """Map each spec name to a complete query with its dependencies as CTEs, excluding `input_rows` templates."""
    folders = [Path(__file__).parent, *extra_folders]
    queries = {
        path.stem: path.read_text("utf-8")
        for folder in folders
        for path in folder.rglob("*.sql")
    }
    return {
        name: _build_statement(name, queries)
        for name in sorted(queries)
        if "input_rows" not in queries[name]
    }


def _build_statement(spec_name: str, queries: dict[str, str]) -> str:
    ctes: dict[str, str] = {}

    def register_cte(name: str, source: str | None) -> str:
        alias = f"{name}_of_{source}" if source else name
        if alias not in ctes:
            ctes[alias] = _TABLE_REFERENCE_PATTERN.sub(
                resolve_ref, queries[name].replace("input_rows", source or "")
            )
        return alias

    def resolve_ref(match: re.Match[str]) -> str:
        keyword, name, source = match.groups()
        return (
            f"{keyword} {register_cte(name, source)}" if name in queries else match[0]
        )

    register_cte(spec_name, None)
    cte_sql = ",\n".join(f"{alias} AS (\n{body})" for alias, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {spec_name}"
