"""DuckDB reference queries over the input tables, used to validate corpus job results."""

from importlib.resources import files

URL_RULES_SQL, ARCHIVE_RECORDS_SQL, SHINGLE_COMPONENTS_SQL = (
    (files(__package__) / "sql" / f"{name}.sql").read_text()
    for name in ("url_rules", "archive_records", "shingle_components")
)
