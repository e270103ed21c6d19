"""DuckDB SQL reference implementations of the exact (non-approximate) queries, used by the tests.

Each ``<name>.sql`` is one SELECT over the dataset's tables. It may select from another statement
by name, and may use the placeholders in ``_PLACEHOLDERS``. The statements are written to be easy
to verify rather than fast, and share no code with the Spark operators.
"""

import re
from pathlib import Path
from string import Template

SQL_FOLDER = Path(__file__).parent

_PLACEHOLDERS = {
    "space": r"\t-\r\x{85}\pZ",
    "padded": r"'^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'",
    "integer": "'^[+-]?[0-9]+$'",
    "number": r"'(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$'",
}


class SqlStatements:
    """Registry of SQL statements loaded from one or more folders, keyed by file stem."""

    def __init__(self, *folders: Path) -> None:
        self._texts = {
            path.stem: Template(path.read_text()).substitute(_PLACEHOLDERS)
            for folder in folders
            for path in sorted(folder.glob("*.sql"))
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def _with_sources(self, name: str) -> list[str]:
        table_refs = re.findall(r"\b(?:FROM|JOIN) (\w+)", self._texts[name])
        dependencies = [
            dep for ref in table_refs if ref in self for dep in self._with_sources(ref)
        ]
        return list(dict.fromkeys([*dependencies, name]))

    def compose(self, name: str) -> str:
        """Return the named statement as self-contained SQL, with its dependencies as CTEs."""
        ctes = [
            f"{cte_name} AS (\n{self._texts[cte_name]})"
            for cte_name in self._with_sources(name)
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
