"""DuckDB SQL equivalents of the ingest jobs."""

from lapsewatch.plans.subscriptions_sql import parse_date_sql
from lapsewatch.sources.schemas import FEEDS, LABELS, LOGS, MEMBERS, TRANSACTIONS, Feed


def _parse_field_sql(field_expr: str, data_type: str) -> str:
    return {
        "string": f"nullif({field_expr}, '')",
        "int": f"CASE WHEN regexp_full_match({field_expr}, '[+-]?[0-9]+') THEN try_cast({field_expr} AS INT) END",
        "double": f"""CASE WHEN regexp_full_match({field_expr}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                      AND isfinite(try_cast({field_expr} AS DOUBLE)) THEN try_cast({field_expr} AS DOUBLE) END""",
        "date": parse_date_sql(field_expr),
    }[data_type]


def validated_lines_sql(feed: Feed) -> str:
    """Build a query that parses each line of a feed into typed fields, `is_header` and any rejection `reason`."""
    columns = list(enumerate(feed.columns.items(), start=1))
    select_list = ", ".join(
        f"{_parse_field_sql(f'fields[{position}]', data_type)} AS {name}"
        for position, (name, data_type) in columns
    )
    bad_field_cases = " ".join(
        (
            f"WHEN is_churn IS NULL OR is_churn NOT IN (0, 1) THEN {position - 1}"
            if name == "is_churn"
            else f"WHEN fields[{position}] != '' AND {name} IS NULL THEN {position - 1}"
        )
        for position, (name, _) in columns
    )
    return f"""
    SELECT *, CASE {bad_field_cases} END AS bad_field,
           CASE WHEN len(fields) < {len(columns)} THEN 'too_few_fields'
                WHEN msno IS NULL THEN 'empty_msno'
                WHEN bad_field IS NOT NULL THEN 'bad_field' END AS reason
    FROM (SELECT *, {select_list}
          FROM (SELECT *, string_split(line, ',') AS fields,
                       line = first(line) OVER (PARTITION BY file_name ORDER BY line_no) AS is_header
                FROM {feed.lines}))"""


def _accepted_rows_sql(feed: Feed) -> str:
    return f"""
    SELECT file_name, line_no, {", ".join(feed.columns)}
    FROM ({validated_lines_sql(feed)})
    WHERE NOT is_header AND reason IS NULL"""


ACCEPTED_MEMBERS = _accepted_rows_sql(MEMBERS)
ACCEPTED_LABELS = _accepted_rows_sql(LABELS)
ACCEPTED_TRANSACTIONS = _accepted_rows_sql(TRANSACTIONS)
ACCEPTED_LOGS = _accepted_rows_sql(LOGS)

REJECTED_LINES = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS feed, file_name, line_no, reason,
               CASE WHEN reason = 'bad_field' THEN bad_field END AS field_no, line
        FROM ({validated_lines_sql(feed)})
        WHERE NOT is_header AND reason IS NOT NULL""" for feed in FEEDS
)
