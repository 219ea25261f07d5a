"""Reference SQL for the named queries, as a test oracle for DuckDB.

Each statement states what a query returns in plain SQL over the tables
registered as views under their names (``heartbeats``, ``machine_events``,
...).  Statements live in ``sql/<query>.sql``; ``{{name}}`` inside one is
replaced by the statement of that name, so derived queries reuse their
inputs' definitions.  The twelve control-limit statements follow one rule and
are built from the report table in :mod:`fleetpulse.operators.machines`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from fleetpulse.operators.machines import COOK_REPORTS

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _control_limits_sql(measure: str, keys: list[str]) -> str:
    key_exprs = {
        "eventdate": "substring(eventtime, 1, 10) AS eventdate",
        "hour": "substring(eventtime, 12, 2) AS hour",
    }
    select_keys = ", ".join(key_exprs.get(k, k) for k in keys)
    group = ", ".join(str(i + 1) for i in range(len(keys)))
    return (
        f"-- Three-sigma limits of {measure} per {', '.join(keys)}.\n"
        f"SELECT {select_keys}, count(*) AS cnt, avg({measure}) AS avg_{measure}, "
        f"stddev_samp({measure}) AS stdev_{measure}, "
        f"avg({measure}) + 3 * stddev_samp({measure}) AS UCL, "
        f"avg({measure}) - 3 * stddev_samp({measure}) AS LCL\n"
        f"FROM ({{{{cook_start_events}}}}) GROUP BY {group}"
    )


# Control-limit reports: query name -> SQL over cook starts.
CONTROL_LIMITS_SQL: dict[str, str] = {
    name: _control_limits_sql(measure, keys) for name, (measure, keys) in COOK_REPORTS.items()
}


def _raw(name: str) -> str:
    if name in CONTROL_LIMITS_SQL:
        return CONTROL_LIMITS_SQL[name]
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


@cache
def reference_sql(name: str) -> str:
    """The self-contained reference statement of a query."""
    text = _raw(name)
    return _INCLUDE.sub(lambda m: _strip_comments(reference_sql(m.group(1))), text)


def available() -> list[str]:
    """Names of all queries with a reference statement."""
    names = {p.stem for p in SQL_DIR.glob("*.sql")} | set(CONTROL_LIMITS_SQL)
    return sorted(names)
