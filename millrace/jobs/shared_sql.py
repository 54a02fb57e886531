"""DuckDB SQL expression builders shared by the expected-result queries."""


def as_integer(expr: str) -> str:
    """Cast ``expr`` to BIGINT, yielding null unless it is digits with an optional minus sign."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def as_number(expr: str) -> str:
    """Cast ``expr`` to DOUBLE, yielding null unless it is a plain decimal number."""
    pattern = r"-?[0-9]+(\.[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def as_utc_time(expr: str) -> str:
    """Parse ``expr`` to a UTC timestamp, yielding null unless it is a valid ISO-8601 date-time."""
    datetime_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    offset_pattern = r"([+-])(\d\d):(\d\d)$"

    def extract_offset(group: int) -> str:
        signed_value = f"regexp_extract({expr}, '{offset_pattern}', 1) || regexp_extract({expr}, '{offset_pattern}', {group})"
        return f"coalesce(try_cast({signed_value} AS INT), 0)"

    return rf"""
        CASE WHEN regexp_full_match({expr}, '.{{19}}(\.\d+)?(Z|[+-]\d\d:\d\d)?')
             THEN try_cast(regexp_extract({expr}, '^{datetime_pattern}') AS TIMESTAMP)
                  - to_minutes({extract_offset(2)} * 60 + {extract_offset(3)}) END"""


def as_json_object(expr: str) -> str:
    """Cast ``expr`` to JSON, yielding null unless it is a JSON object."""
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = 'OBJECT' THEN {expr}::JSON END"


def json_number(json_expr: str, key: str) -> str:
    """Extract ``key`` from ``json_expr`` as DOUBLE, yielding null unless it is a JSON number."""
    is_number = f"json_type({json_expr}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN ({json_expr} ->> '{key}')::DOUBLE END"


def json_integer(json_expr: str, key: str, data_type: str = "BIGINT") -> str:
    """Extract field ``key``, yielding null unless it is a JSON integer that fits ``data_type``."""
    is_integer = f"json_type({json_expr}, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({json_expr} ->> '{key}' AS {data_type}) END"


def csv_fields(line: str) -> str:
    """Split a CSV line into fields and unquote them. Assumes balanced quotes."""
    return f"""
        list_transform(
            regexp_extract_all({line} || ',', '((?:"[^"]*"|[^,"])*),', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def words(expr: str) -> str:
    """Split ``expr`` on whitespace into a list of words."""
    return rf"regexp_extract_all({expr}, '[^ \t\n\r\f]+')"
