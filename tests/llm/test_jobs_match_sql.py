import duckdb
import pytest
from pyspark.sql import functions as F

from loopmart.llm import duckdb_sql, queries
from tests.compare import assert_matches_sql


@pytest.fixture
def duck(sample_tables):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{sample_tables}/{name}.parquet'"
        )
    return connection


def test_url_rules_match_sql(spark, sample_tables, duck):
    result_df = queries.url_verdicts(spark, sample_tables).drop(
        "bad_rate", "bad_rate_bound"
    )
    rule_verdicts_df = result_df.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_matches_sql(rule_verdicts_df, duck, duckdb_sql.URL_RULES_SQL)


def test_archive_records_match_sql(spark, sample_tables, duck):
    result_df = queries.archive_round_trip(spark, sample_tables)
    assert_matches_sql(result_df, duck, duckdb_sql.ARCHIVE_RECORDS_SQL)


def test_shingle_components_match_sql(spark, sample_tables, duck):
    result_df = queries.near_duplicates(spark, sample_tables)
    assert_matches_sql(result_df, duck, duckdb_sql.SHINGLE_COMPONENTS_SQL)
