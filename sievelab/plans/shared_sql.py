"""DuckDB SQL fragments shared by the SQL implementations of several jobs."""


def parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {data_type}) END"


def parse_decimal_sql(expr: str) -> str:
    is_decimal = rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def parse_padded_decimal_sql(expr: str) -> str:
    return parse_decimal_sql(rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')")


def draw(key: str, seed: int = 42) -> str:
    return f"(('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT / 4294967296.0)"


def three_way_split_sql(key: str) -> str:
    return f"CASE WHEN {draw(key)} < 0.8 THEN 'train' WHEN {draw(key)} < 0.9 THEN 'validation' ELSE 'test' END"
