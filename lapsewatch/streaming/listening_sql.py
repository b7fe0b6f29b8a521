"""DuckDB SQL for the expected output of the listening streams once all input has been processed."""

from lapsewatch.plans.ingest_sql import validated_lines_sql
from lapsewatch.plans.listening_sql import TYPED_LOGS, finite_sum_sql
from lapsewatch.sources.schemas import LOGS

LOG_FILE_SUMMARY = f"""
    SELECT file_name,
           count(*) FILTER (is_header) AS header_lines,
           count(*) FILTER (is_accepted) AS accepted_lines,
           count(*) FILTER (NOT is_header AND NOT is_accepted) AS rejected_lines,
           min(log_date) FILTER (is_accepted) AS first_log_date,
           max(log_date) FILTER (is_accepted) AS last_log_date,
           {finite_sum_sql("total_secs", "is_accepted")} AS total_secs
    FROM (SELECT *, NOT is_header AND reason IS NULL AS is_accepted FROM ({validated_lines_sql(LOGS)}))
    GROUP BY file_name"""

TOTALS_WITH_LAST_DAY = f"""
    SELECT msno, {finite_sum_sql("total_secs")} AS total_secs, count(*) AS log_count, max(log_date) AS last_log_date
    FROM ({TYPED_LOGS})
    GROUP BY msno"""

DAILY_USAGE = f"""
    SELECT log_date, count(*) AS log_rows, count(DISTINCT msno) AS listeners,
           {finite_sum_sql("total_secs")} AS total_secs
    FROM (SELECT DISTINCT * FROM ({TYPED_LOGS}))
    WHERE log_date IS NOT NULL
    GROUP BY log_date"""
