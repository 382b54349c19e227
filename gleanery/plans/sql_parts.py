"""DuckDB SQL fragments shared by multiple queries."""

# Unicode whitespace, for use inside a regex character class.
SPACE_SQL = r"\t-\r\x{85}\p{Z}"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{SPACE_SQL}]+|[{SPACE_SQL}]+$', '', 'g')"


def integer_sql(expr: str) -> str:
    return f"TRY_CAST(regexp_extract({trim_sql(expr)}, '^[+-]?[0-9]+$') AS BIGINT)"


def not_nan_sql(expr: str) -> str:
    """Return SQL that converts NaN to NULL.

    NaN is matched as a string because Parquet statistics omit it, which leads DuckDB to optimize
    away other NaN checks.
    """
    return f"if({expr}::TEXT LIKE '%nan', NULL, {expr})"


def regex_tokens_sql(expr: str, pattern: str = f"[^{SPACE_SQL}]+") -> str:
    """Return SQL that yields one row per regex match, tokenizing on whitespace by default."""
    return f"unnest(regexp_extract_all({expr}, '{pattern}'))"


def word_list_sql(kind: str) -> str:
    return f"(SELECT list_name, unnest(words) AS word FROM word_lists WHERE kind = '{kind}')"


def latest_fetch_sql(kind: str, partition_by: str = "url") -> str:
    """Return a subquery for the latest successful fetch of ``kind`` per key (URL by default)."""
    return f"""(
    FROM source_fetches WHERE kind = '{kind}' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""
