"""DuckDB SQL equivalents of the statement history queries."""


def _select_recent_statement(
    partition_key: str, statement_type: str, history_limit: int, direction: str
) -> str:
    return f"""
        WITH recent AS (
            SELECT *, row_number() OVER (
                PARTITION BY {partition_key} ORDER BY start_time DESC, query_id DESC) AS age
            FROM query_history),
        matches AS (
            SELECT * FROM recent WHERE age <= {history_limit} AND starts_with(query_text, '{statement_type}')
            QUALIFY row_number() OVER (PARTITION BY {partition_key} ORDER BY age {direction}) = 1)
        SELECT {partition_key}, query_id, start_time, query_text
        FROM (SELECT DISTINCT {partition_key} FROM query_history) LEFT JOIN matches USING ({partition_key})"""


HISTORY_LAST_DELETE = _select_recent_statement("user_name", "delete", 100, "ASC")

HISTORY_FIRST_UPDATE = _select_recent_statement("session_id", "update", 5, "DESC")

HISTORY_LAST_INSERT = _select_recent_statement("user_name", "insert", 100, "ASC")

STATEMENTS_LIKE = "SELECT * FROM query_history WHERE starts_with(query_text, 'delete')"

STATEMENTS_BY_WEEKDAY = """
SELECT strftime(start_time, '%a') AS day_name, count(*) AS num_statements,
       count(DISTINCT user_name) AS num_users
FROM query_history GROUP BY ALL"""

WORKING_HOURS = """
SELECT user_name, min(strftime(start_time, '%H:%M:%S.%f')) AS earliest,
       max(strftime(start_time, '%H:%M:%S.%f')) AS latest
FROM query_history GROUP BY ALL"""

STATEMENT_FINGERPRINTS = """
SELECT md5(query_text) AS fingerprint, count(*) AS runs FROM query_history GROUP BY ALL"""

STATEMENT_LENGTHS = r"""
SELECT query_id, len(regexp_extract_all(query_text, '\w+')) AS num_words,
       len(string_split(query_text, chr(10))) AS num_lines
FROM query_history"""
