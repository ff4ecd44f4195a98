"""Reference implementations of the queries in plain, single-node DuckDB SQL.

``<query>.sql`` defines a query's expected result over views named after the snapshot's tables, and
``shared/<relation>.sql`` defines a CTE used by several queries. The tests compare each query
against its reference SQL.
"""

import re
from importlib.resources import files

# In dependency order.
_SHARED_CTES = (
    "checked_cells",
    "checked_records",
    "staged_entries",
    "staged_keys",
    "misfit_cells",
    "delivery_verdicts",
    "accepted_records",
    "accepted_entries",
    "stored_prices",
    "level_entries",
    "timed_reports",
)


def list_defined_queries() -> list[str]:
    names = (path.name for path in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def get_query_sql(query: str) -> str:
    """Return a query's reference SQL as a single self-contained statement."""
    return prepend_shared_ctes(_read_resource(f"{query}.sql"))


def prepend_shared_ctes(body: str) -> str:
    """Prepend the shared CTEs that a statement depends on, directly or transitively."""
    combined_sql, ctes = body, []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b{name}\b", combined_sql):
            ctes.insert(0, f"{name} AS (\n{_read_resource(f'shared/{name}.sql')})")
            combined_sql += ctes[0]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})" if ctes else body


def _read_resource(name: str) -> str:
    return files(__name__).joinpath(name).read_text(encoding="utf-8")
