"""Reference SQL implementations of the predefined jobs, used to validate the Spark results.

Each file in ``sql`` holds one DuckDB query over the input tables, written for clarity rather than
speed. A query can select from other files by name. The directive ``-- raw_readings := other`` makes
all of them read another file in place of that input table, while ``rerun(name, other)`` applies the
override to a single reference to one file. DuckDB divides decimals in floating point, so two macros
provide exact results, rounded half away from zero:

- ``exact_ratio(n, d, p, s)``: integer n divided by integer d, as a decimal(p, s)
- ``exact_mean(column, p, s)``: the mean of a decimal column, as a decimal(p, s)
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for the named query."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql(name: str, readings_query: str | None = None) -> str:
    """Build a standalone statement, replacing ``raw_readings`` with ``readings_query`` if given."""
    ctes: dict[str, str] = {}
    if readings_query:
        _gather(readings_query, ctes)
        ctes["raw_readings"] = f"SELECT * FROM {readings_query}\n"
    _gather(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _gather(name: str, ctes: dict[str, str]) -> None:
    sql = (_SQL_DIR / f"{name}.sql").read_text()
    for table, replacement in re.findall(r"^-- (\w+) := (\w+)$", sql, re.MULTILINE):
        _gather(replacement, ctes)
        ctes[table] = f"SELECT * FROM {replacement}\n"
    for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if dependency not in ctes and has_sql(dependency):
            _gather(dependency, ctes)
    sql = re.sub(
        r"rerun\((\w+), (\w+)\)", lambda match: f"({build_sql(*match.groups())})", sql
    )
    sql = re.sub(
        r"exact_mean\((\w+), (\d+), (\d+)\)", lambda match: _mean(*match.groups()), sql
    )
    ctes[name] = re.sub(
        r"exact_ratio\(([^,]+), ([^,]+), (\d+), (\d+)\)",
        lambda match: _ratio(*match.groups()),
        sql,
    )


def _mean(column: str, precision: str, scale: str) -> str:
    scaled_sum = f"sum(({column}::DECIMAL(30, 6) * 1000000)::HUGEINT)"
    return _ratio(scaled_sum, f"nullif(count({column}), 0) * 1000000", precision, scale)


def _ratio(numerator: str, denominator: str, precision: str, scale: str) -> str:
    n = f"(({numerator})::HUGEINT * {10 ** int(scale)})"
    d = f"({denominator})::HUGEINT"
    rounded_quotient = (
        f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    )
    scale_factor = f"0.{'1'.zfill(int(scale))}"
    return f"TRY_CAST(({rounded_quotient})::DECIMAL(28, 0) * {scale_factor} AS DECIMAL({precision}, {scale}))"
