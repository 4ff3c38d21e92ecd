"""Jobs whose result SQL can state return the same rows as that SQL on DuckDB."""

import os

import pytest

from eventlens.llm import exact_copies, filter_audit, repeated_lines, vector_search
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

JOBS = [
    (exact_copies.document_copies, exact_copies.DOCUMENT_COPIES_SQL),
    (repeated_lines.document_lines, repeated_lines.DOCUMENT_LINES_SQL),
    (vector_search.nearest_embeddings, vector_search.NEAREST_EMBEDDINGS_SQL),
    (filter_audit.document_filters, filter_audit.DOCUMENT_FILTERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, data_root, job, sql, scale):
    base = os.path.join(data_root, scale)
    con = duck(base)
    for table in ("documents", "embeddings", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(base, table)}.parquet')")
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(con, sql), f"{job.__name__}@{scale}")
