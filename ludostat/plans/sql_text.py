"""Helpers that spell exact rounding in DuckDB SQL, for the reference queries."""


def ratio_sql(numer: str, denom: str, places: int, denom_scale: int = 0) -> str:
    """DuckDB text for ``numer / denom`` rounded half away from zero, as DOUBLE."""
    a = f"CAST(({numer}) * {10 ** (places + denom_scale)} AS HUGEINT)"
    d = f"CAST(({denom}) * {10 ** denom_scale} AS HUGEINT)"
    return (f"(CASE WHEN {d} <> 0 THEN (CASE WHEN ({a} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
            f" * ((2 * abs({a}) + abs({d})) // (2 * abs({d}))) / {10 ** places} END)::DOUBLE")


def mean_sql(column: str, places: int = 2) -> str:
    return ratio_sql(f"sum({column})", f"count({column})", places)


def money_sql(amount: str) -> str:
    return f"round({amount}, 2)::DOUBLE"
