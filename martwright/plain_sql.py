"""Reference implementations of the queries in plain DuckDB SQL.

The statements are stored in a `sql` directory next to the code they describe. They favour simplicity over scalability,
which makes them a cross-check for the Spark code. `{name}` in a statement expands to another statement as a subquery,
and `{name@2018-09-01}` does the same using only the raw batches up to that date.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{([a-z_]+)(?:@(\d{4}-\d\d-\d\d))?\}")
_RAW_TABLE = re.compile(r"(?<=FROM )raw_[a-z_]+")


class SqlStatementLibrary:
    """Loads SQL statements from this package and any additional directories."""

    def __init__(self, *extra_dirs: Path):
        roots = (Path(__file__).parent, *extra_dirs)
        self._files = {
            file.stem: file for root in roots for file in root.glob("*/sql/*.sql")
        }

    @property
    def names(self) -> set[str]:
        return set(self._files)

    def statement(self, name: str, as_of: str | None = None) -> str:
        """Render the named statement as a self-contained SELECT over the raw and landing tables."""
        sql = self._files[name].read_text(encoding="utf-8")
        if as_of:
            sql = _RAW_TABLE.sub(
                rf"(SELECT * FROM \g<0> WHERE load_date <= DATE '{as_of}')", sql
            )
        return _INCLUDE.sub(
            lambda match: f"(\n{self.statement(match[1], match[2] or as_of)})", sql
        )
