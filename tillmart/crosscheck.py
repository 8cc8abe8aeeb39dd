"""DuckDB reference queries over the landing tables, used to validate the results of the Spark jobs.

Each ``.sql`` file in this package holds one SELECT and may reference the other files by name, as if they were tables.
Shared expressions are written as ``$name(column, ...)`` macros and defined in ``SQL_MACROS``.
"""

from __future__ import annotations

import re
from collections import ChainMap
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_TRIMMED_TEXT = "trim(#1, ' ')"
_WHEN_INTEGER = rf"CASE WHEN regexp_full_match({_TRIMMED_TEXT}, '[+-]?\d+')"
_WHEN_NUMBER = (
    rf"CASE WHEN regexp_full_match({_TRIMMED_TEXT}, '[+-]?(\d+\.?\d*|\.\d+)')"
)
_WHEN_TIMESTAMP = (
    rf"CASE WHEN regexp_full_match({_TRIMMED_TEXT}, '\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?') "
    f"AND {_TRIMMED_TEXT} >= '0001'"
)

# In each template, #1 and #2 are placeholders for the macro arguments.
SQL_MACROS = {
    "text": f"nullif({_TRIMMED_TEXT}, '')",
    "int": f"{_WHEN_INTEGER} THEN TRY_CAST({_TRIMMED_TEXT} AS INTEGER) END",
    "byte": f"{_WHEN_INTEGER} THEN TRY_CAST(TRY_CAST({_TRIMMED_TEXT} AS INTEGER) AS UTINYINT)::SMALLINT END",
    "money": f"{_WHEN_NUMBER} THEN TRY_CAST(TRY_CAST({_TRIMMED_TEXT} AS DECIMAL(38,2)) AS DECIMAL(18,2)) END",
    "degrees": f"{_WHEN_NUMBER} THEN TRY_CAST(TRY_CAST({_TRIMMED_TEXT} AS DECIMAL(38,7)) AS DECIMAL(10,7)) END",
    "date": f"{_WHEN_TIMESTAMP} THEN TRY_CAST(left({_TRIMMED_TEXT}, 10) AS DATE) END",
    "time": (
        f"{_WHEN_TIMESTAMP} AND replace({_TRIMMED_TEXT}, 'T', ' ') < '9999-12-31 23:59:59.5' "
        f"THEN TRY_CAST(left({_TRIMMED_TEXT}, 19) AS TIMESTAMP) + to_seconds((substr({_TRIMMED_TEXT}, 21, 1) >= '5')::INTEGER) END"
    ),
    "per": (
        "(sign(#1) * (((abs(#1::DECIMAL(38,2)) * 200)::HUGEINT + #2) // nullif(#2::HUGEINT * 2, 0)) * 0.01)"
        "::DECIMAL(18,2)"
    ),
    "quintiles": (
        "(ntile(5) OVER (PARTITION BY #1 ORDER BY recency_days, #2))::SMALLINT AS r_score, "
        "(ntile(5) OVER (PARTITION BY #1 ORDER BY frequency_orders DESC, #2))::SMALLINT AS f_score, "
        "(ntile(5) OVER (PARTITION BY #1 ORDER BY monetary_value DESC NULLS LAST, #2))::SMALLINT AS m_score"
    ),
    "figure": "(max(check_value) FILTER (check_name = '#1'))::BIGINT AS #1",
}


@cache
def _read_sql_files(folder: Path) -> dict[str, str]:
    return {path.stem: path.read_text().strip() for path in folder.rglob("*.sql")}


def _expand_macro(call: re.Match) -> str:
    args = call[2].split(", ")
    return re.sub(
        r"#(\d)", lambda placeholder: args[int(placeholder[1]) - 1], SQL_MACROS[call[1]]
    )


def load_reference_sql(*override_dirs: Path) -> Mapping[str, str]:
    """Return the text of each ``.sql`` file by name. Files in ``override_dirs`` take precedence over bundled ones."""
    return ChainMap(*map(_read_sql_files, (*override_dirs, Path(__file__).parent)))


def expected_sql(name: str, *override_dirs: Path) -> str:
    """Return ``<name>.sql`` as a self-contained query, with its dependencies included as CTEs."""
    statements = load_reference_sql(*override_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", statements[cte_name]):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            r"\$(\w+)\(([\w, ]+)\)", _expand_macro, statements[cte_name]
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
