"""Reference implementations of the queries in plain single-node SQL for DuckDB.

Each statement is stored in the ``sql`` folder of its query's package and named after the query. It defines
the expected result without the Spark code's scalability optimizations, and the tests compare the two.
A ``${name}`` placeholder expands to the shared fragment ``name.sql`` in this folder.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the SQL statement that produces the same rows as ``query``, or ``None`` if there is none."""
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return _expand_fragments(sql_file.read_text()) if sql_file.is_file() else None


def _expand_fragments(sql: str) -> str:
    def load_fragment(match: re.Match) -> str:
        return _expand_fragments((files(__name__) / f"{match[1]}.sql").read_text())

    return re.sub(r"\$\{(\w+)\}", load_fragment, sql)
