"""DuckDB SQL stating what each job returns, used to check the Spark jobs.

Each statement lives in a ``.sql`` file beside the code it checks and reads the raw
tables as views named ``product``, ``shopper``, ``shop_order``, ``order_items`` and
``product_feed``. Reports start with ``WITH $clean_tables`` and get the clean-table
prelude spliced in; ``$name`` placeholders take the job's parameters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal
from pathlib import Path
from string import Template
from typing import Any

_PACKAGE = Path(__file__).resolve().parent.parent


def _read(relative: str) -> str:
    return (_PACKAGE / relative).read_text()


def _literal(value: Any) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int | float | Decimal):
        return str(value)
    if isinstance(value, list | tuple):
        return ", ".join(_literal(v) for v in value)
    return str(value)


def _date_bounds(column: str, start: dt.date | None, end: dt.date | None) -> str:
    parts = []
    if start is not None:
        parts.append(f"AND {column} >= {_literal(start)}")
    if end is not None:
        parts.append(f"AND {column} < {_literal(end)}")
    return " ".join(parts)


def clean_tables_prelude() -> str:
    """The clean tables as CTEs, without the leading ``WITH``."""
    lines = _read("plans/clean_tables.sql").splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def render(relative: str, **params: Any) -> str:
    """Fill a ``.sql`` file (path relative to the package) with parameters."""
    values: dict[str, str] = {"clean_tables": clean_tables_prelude()}
    for key, value in params.items():
        if key in ("start", "end"):
            continue
        values[key] = _literal(value)
    if "start" in params or "end" in params:
        values["date_bounds"] = _date_bounds("order_date", params.get("start"), params.get("end"))
    else:
        values["date_bounds"] = ""
    return Template(_read(relative)).substitute(values)


def role_ages_sql(as_of: dt.date | None) -> str:
    return render("plans/role_ages.sql", as_of=as_of if as_of is not None else "current_date")


def buyers_of_top_products_sql(industry: str, line: str, top_n: int, k: int, at_least: bool) -> str:
    return render(
        "plans/buyers_of_top_products.sql",
        industry=industry,
        line=line,
        top_n=top_n,
        count_test=f"{'>=' if at_least else '='} {k}",
    )


def high_value_customers_sql(industries, min_orders: int, min_revenue: Decimal) -> str:
    return render(
        "plans/high_value_customers.sql",
        industries=", ".join(f"'{i}'" for i in industries),
        min_orders=min_orders,
        min_revenue=min_revenue,
    )


def products_under_several_ids_sql(blanks: str) -> str:
    return render("operators/products_under_several_ids.sql", blanks=" || ".join(f"chr({ord(c)})" for c in blanks))


def quality_checks_report_sql() -> str:
    def body(name: str) -> str:
        return "\n".join(
            line for line in _read(f"operators/{name}.sql").splitlines() if not line.startswith("--")
        )

    return Template(_read("operators/quality_checks_report.sql")).substitute(
        check_unique=body("check_unique"),
        check_not_null=body("check_not_null"),
        check_relationship=body("check_relationship"),
    )


def customer_rfm_scores_sql() -> str:
    return Template(_read("plans/customer_rfm_scores.sql")).substitute(
        activity=render("plans/customer_recency_frequency.sql")
    )


def catalogue_change_history_sql(line_pattern: str) -> str:
    return Template(_read("streaming/catalogue_change_history.sql")).substitute(
        typed=render("sources/csv_typed_load.sql", line_pattern=line_pattern)
    )


def run_reports_sql(report_sql: Mapping[str, str]) -> str:
    """Row count of every report, from each report's own statement."""
    parts = [
        f"SELECT '{name}' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql.strip().rstrip(';')}) r"
        for name, sql in report_sql.items()
    ]
    return "\nUNION ALL\n".join(parts)
