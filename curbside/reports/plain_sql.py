"""The five daily reports in Spark SQL, for consumers that can only access the table through the catalog."""

_LATEST_DAY_SQL = "(SELECT max(created_day) FROM {table})"

_REPORT_SQL = {
    "metrics": """
        SELECT created_day AS request_date, count(*) AS total_requests,
               count_if(status = 'Closed') AS closed_requests, count_if(status != 'Closed') AS open_requests
        FROM {table}
        GROUP BY ALL ORDER BY request_date DESC LIMIT 7""",
    "top_complaints": f"""
        SELECT created_day AS request_date, complaint_type, count(*) AS count
        FROM {{table}} WHERE created_day = {_LATEST_DAY_SQL}
        GROUP BY ALL ORDER BY count DESC, complaint_type LIMIT 10""",
    "top_agencies": f"""
        SELECT created_day AS request_date, agency_name, count(*) AS count
        FROM {{table}} WHERE created_day = {_LATEST_DAY_SQL} AND agency_name IS NOT NULL
        GROUP BY ALL ORDER BY count DESC, agency_name LIMIT 10""",
    "borough_trends": f"""
        SELECT created_day AS request_date, borough, count(*) AS count
        FROM {{table}} WHERE created_day > {_LATEST_DAY_SQL} - 7 AND borough IS NOT NULL
        GROUP BY ALL ORDER BY ALL""",
    "status_trends": f"""
        SELECT created_day AS request_date, status, count(*) AS count
        FROM {{table}} WHERE created_day > {_LATEST_DAY_SQL} - 7
        GROUP BY ALL ORDER BY ALL""",
}


def report_statements(table_name: str) -> dict[str, str]:
    """Return the SQL for each report on the given table; each query matches the published report of the same name."""
    return {
        name: statement.format(table=table_name)
        for name, statement in _REPORT_SQL.items()
    }
