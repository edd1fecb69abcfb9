import duckdb
import pytest

from tests.compare import assert_rows_equal, to_tuples
from tillroll.llm import jobs, jobs_sql

REFERENCE_SQL_BY_JOB = {
    jobs.repeated_lines: jobs_sql.REPEATED_LINES,
    jobs.exact_duplicate_groups: jobs_sql.EXACT_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, job, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(REFERENCE_SQL_BY_JOB[job]).to_arrow_table()
    actual = job(spark, medium_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, to_tuples(expected))
