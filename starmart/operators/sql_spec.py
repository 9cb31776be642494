"""Standard-SQL statements of what the models and reports return, for testing.

``models.sql`` defines every model as a common table expression over the raw tables;
each report has its own ``<name>.sql`` SELECT beside this module. ``spec_sql(name)``
joins the two into one statement that any SQL engine with the raw tables registered under
their names (``raw_orders``, ...) can run, e.g. DuckDB in the test suite.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
# Folders holding per-query statements: the reports here, the source scan beside its reader.
_FOLDERS = (_HERE, _HERE.parent / "sources")

# Models whose statement is the common table expression of the same name.
_PLAIN_MODELS = (
    "stg_customers",
    "stg_orders",
    "stg_lineitems",
    "stg_nations",
    "stg_regions",
    "stg_suppliers",
    "stg_parts",
    "stg_partsupps",
    "int_lineitem_revenue",
    "int_partsupp_enriched",
    "dim_nations",
    "dim_customers",
    "dim_suppliers",
    "dim_parts",
    "fct_orders",
)


@cache
def _text(file_name: str) -> str:
    return (_HERE / file_name).read_text()


def _models_prelude() -> str:
    lines = [ln for ln in _text("models.sql").splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def _statement_file(name: str) -> Path | None:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists() and name != "models":
            return path
    return None


def available() -> list[str]:
    """Names with a SQL statement."""
    files = {p.stem for folder in _FOLDERS for p in folder.glob("*.sql") if p.stem != "models"}
    return sorted(files | set(_PLAIN_MODELS))


def with_models(body: str) -> str:
    """Prefix ``body`` (a SELECT over model names) with the model definitions."""
    return f"WITH {_models_prelude()}\n{body.strip()}"


def spec_sql(name: str) -> str:
    """One SQL statement over the raw tables that returns the rows of ``name``."""
    path = _statement_file(name)
    if path is not None:
        return with_models(path.read_text())
    if name in _PLAIN_MODELS:
        return with_models(f"SELECT * FROM {name}")
    raise KeyError(f"no SQL statement for {name!r}")
