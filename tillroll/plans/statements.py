"""DuckDB reference SQL, stored alongside the queries, that defines each query's expected result.

In a statement, ``{raw}`` expands to the raw input and ``{name}`` to another statement as a
subquery. ``{name:source}`` expands to that subquery with the statement ``source`` as its raw input.
"""

import re
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)(?::([a-z_]+))?\}")


def statement_names() -> list[str]:
    """Return the names of all statements. A query's reference statement has the same name as the query."""
    return sorted(path.stem for path in Path(__file__).parent.glob("*/*.sql"))


def load_statement(name: str, raw: str = "sales_raw") -> str:
    """Load ``<name>.sql`` and recursively expand its placeholders."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")

    def expand(placeholder: re.Match) -> str:
        ref, source = placeholder.groups()
        return (
            raw
            if ref == "raw"
            else f"({load_statement(ref, f'({load_statement(source)})' if source else raw)})"
        )

    return _PLACEHOLDER_PATTERN.sub(expand, path.read_text(encoding="utf-8"))
