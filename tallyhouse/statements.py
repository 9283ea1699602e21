"""Reference SQL statements for validating job output on a second engine (DuckDB).

Each statement lives in the ``sql`` directory next to its job's code and reads the source tables by
name. A first line such as ``-- uses: ods_customers, fact_sales`` declares its dependencies.
Prefixing any name with ``earlier_``, as in ``earlier_fact_sales``, evaluates it against the prior extract.
The jobs never run these statements, which favor obvious correctness over scalability.
"""

from collections.abc import Iterable
from pathlib import Path

from tallyhouse.retail import ENTITIES

_USES_DIRECTIVE = "-- uses:"
_EARLIER_PREFIX = "earlier_"
_PACKAGE = Path(__file__).parent


def find_statement_files(extra_dirs: Iterable[Path] = ()) -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {
        path.stem: path
        for sql_dir in (*_PACKAGE.glob("*/sql"), *extra_dirs)
        for path in sql_dir.glob("*.sql")
    }


def build_statement(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Build the SQL for statement ``name``, including its transitive dependencies as CTEs."""
    files = find_statement_files(extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name.startswith(_EARLIER_PREFIX):
            source_overrides = ", ".join(
                f"raw_{entity.name} as (from prior_{entity.name})"
                for entity in ENTITIES
            )
            sql = f"with {source_overrides} from ({build_statement(cte_name.removeprefix(_EARLIER_PREFIX))})"
        else:
            sql = files[cte_name].read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} as (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"with {definitions}\nselect * from {name}"
