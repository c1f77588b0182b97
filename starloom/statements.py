"""Reference SQL statements for the queries, used as documentation and in tests.

Each package keeps them in its ``sql`` folder. They are written for DuckDB and read the extracts as
views. Surrogate keys and random selections cannot be reproduced in SQL, so those columns are
omitted.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+)/(\w+) \}\}")


def load_statements() -> dict[str, str]:
    """Load all SQL statements, keyed by file name without the extension."""
    return {
        path.stem: read_statement(path)
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }


def is_complete(statement: str) -> bool:
    """Return whether the statement produces every column of the corresponding query."""
    return not statement.startswith("-- Without the columns")


def read_statement(path: Path) -> str:
    """Read a SQL file, expanding each ``{{ package/name }}`` include into a subquery."""

    def expand_include(match: re.Match) -> str:
        package, name = match.groups()
        return (
            "(\n" + read_statement(_PACKAGE_DIR / package / "sql" / f"{name}.sql") + ")"
        )

    return _INCLUDE_PATTERN.sub(expand_include, path.read_text(encoding="utf-8"))
