"""What each job returns, stated a second time in plain DuckDB SQL.

`<job>.sql` favours the obvious formulation over the scalable one, and the tests compare every job
with it. Statements read the input tables by name, and may use these shared relations:

- `tickets`, `updates`, `json_tickets`: raw_tickets, ticket_updates and the parsed JSON lines with
  clean values, their `entries` as (repo, lines) structs, and the dirty scalars in `raw`
- `json_lines`: the non-blank lines of ticket_json with their raw fields
- `repaired_lines`, `repaired_tickets`: those lines with ids, dates and hours mended, and cleaned
- `entries`, `kpi_elements`: `tickets` with one row per entry or KPI element
- `current_tickets`: `tickets` after all `updates`

DuckDB is looser than the jobs in two known ways: it accepts a trailing comma in JSON, and it
changes case one character at a time, which gets letters such as the Greek final sigma wrong.
"""

import re
from importlib.resources import files
from string import Template, ascii_uppercase

_SQL_DIR = files(__package__)

_STRUCT_SLOTS = (
    "[" + ", ".join(f"{{repo: '{r}', lines: e.{r}}}" for r in ascii_uppercase) + "]"
)
_MAP_SLOTS = "list_transform(map_entries(e), lambda p: {repo: p.key, lines: p.value})"

# Shared relations, each after those it builds on: its file, and the values of its placeholders.
_SHARED_CTES = {
    "json_lines": ("parsed_lines", {}),
    "json_tickets": ("clean_values", {"source": "json_lines", "slots": _MAP_SLOTS}),
    "repaired_lines": ("repaired_lines", {}),
    "repaired_tickets": (
        "clean_values",
        {"source": "repaired_lines", "slots": _MAP_SLOTS},
    ),
    "tickets": ("clean_values", {"source": "raw_tickets", "slots": _STRUCT_SLOTS}),
    "updates": ("clean_values", {"source": "ticket_updates", "slots": _STRUCT_SLOTS}),
    "entries": ("entries", {}),
    "kpi_elements": ("kpi_elements", {}),
    "current_tickets": ("current_tickets", {}),
}


def names() -> list[str]:
    """The jobs that have a statement."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in _SQL_DIR.iterdir()
        if f.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """The complete statement for a job."""
    return with_shared_ctes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prefix a query with the definitions of the shared relations that it uses."""
    definitions: list[str] = []
    for relation, (file, values) in reversed(_SHARED_CTES.items()):
        if re.search(rf"\b(FROM|JOIN)\s+{relation}\b", " ".join([query, *definitions])):
            text = (_SQL_DIR / "shared" / f"{file}.sql").read_text(encoding="utf-8")
            definitions.insert(
                0, f"{relation} AS (\n{Template(text).safe_substitute(values)})"
            )
    if not definitions:
        return query
    return "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{query})"
