"""Independent reference implementations of the queries in DuckDB SQL, used by tests to verify Spark results."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).with_name("shared")


def load_duckdb_sql(query: Callable) -> str | None:
    """Load `<query name>.sql` from the query function's directory, or return None if it does not exist.

    Each `${name}` placeholder expands to the contents of `shared/<name>.sql`. The SQL omits
    nondeterministic columns, such as new surrogate keys and the run timestamp.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _expand_includes(_SHARED_SQL_DIR / f"{match[1]}.sql"),
        path.read_text().strip(),
    )
