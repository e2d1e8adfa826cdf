"""Reference implementations of the jobs in plain DuckDB SQL.

The ``.sql`` files next to the jobs favor clarity over scalability, and the tests compare job results against them.
A file can select from the raw tables or from any other file by name, and can use the three parsing macros below.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_PADDING_PATTERN = r"[\x00-\x20\x7f]*"
_DATE_PATTERN = rf"(?s)^{_PADDING_PATTERN}(\d{{4}})(?:-(\d{{1,2}})(?:-(\d{{1,2}})(?:[ T].*)?)?)?{_PADDING_PATTERN}$"
_INT_PATTERN = rf"^{_PADDING_PATTERN}([+-]?\d+)(?:\.\d*)?{_PADDING_PATTERN}$"
_DOUBLE_PATTERN = rf"(?i)^{_PADDING_PATTERN}(?:([+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?)[df]?|(nan|[+-]?inf(?:inity)?)){_PADDING_PATTERN}$"


def _parse_date_sql(text: str) -> str:
    year, month, day = (
        f"nullif(regexp_extract({text}, '{_DATE_PATTERN}', {group}), '')"
        for group in (1, 2, 3)
    )
    return f"try_cast(nullif({year}, '0000') || '-' || ifnull({month}, '1') || '-' || ifnull({day}, '1') AS DATE)"


def _parse_int_sql(text: str) -> str:
    return f"try_cast(regexp_extract({text}, '{_INT_PATTERN}', 1) AS INTEGER)"


def _parse_double_sql(text: str) -> str:
    return f"try_cast(regexp_extract({text}, '{_DOUBLE_PATTERN}', 1) || regexp_extract({text}, '{_DOUBLE_PATTERN}', 2) AS DOUBLE)"


_SQL_MACROS = {
    "read_date": _parse_date_sql,
    "read_int": _parse_int_sql,
    "read_double": _parse_double_sql,
}
_MACRO_CALL_PATTERN = re.compile(
    rf"\b({'|'.join(_SQL_MACROS)})\(((?:[^()]|\([^()]*\))*)\)"
)


def _find_sql_files(extra_dirs: Sequence[Path]) -> dict[str, Path]:
    return {
        path.stem: path
        for directory in (_PACKAGE_DIR, *extra_dirs)
        for path in directory.rglob("*.sql")
    }


def list_definitions(extra_dirs: Sequence[Path] = ()) -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files(extra_dirs))


def render_definition(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Render the named definition as a single query over the raw tables, with its dependencies as CTEs."""
    files, ctes = _find_sql_files(extra_dirs), {}

    def add_cte(cte_name: str) -> None:
        sql = _MACRO_CALL_PATTERN.sub(
            lambda match: _SQL_MACROS[match[1]](match[2]),
            files[cte_name].read_text(encoding="utf-8"),
        )
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table in files and table not in ctes:
                add_cte(table)
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
