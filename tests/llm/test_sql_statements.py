import duckdb
import pyarrow as pa
import pytest

from foldwise.llm import jobs
from tests.comparing import assert_same_rows
from tests.llm.texts import read


@pytest.mark.parametrize(
    "job", [jobs.benchmark_overlap, jobs.archived_pages, jobs.jaccard_components]
)
def test_job_matches_reference_sql_on_heavily_duplicated_input(
    spark, tiny_dir, tmp_path, job
):
    tables = {
        name: read(tiny_dir, name) for name in ("documents", "benchmark", "pages")
    }
    tables["documents"].loc[::3, "text"] = " ".join(tables["benchmark"].text[8:12])
    tables["pages"].loc[::3, "html"] = tables["pages"].html[10]
    tables["documents"].loc[1, "text"] = tables["pages"].loc[1, "html"] = None
    tables["benchmark"].loc[0, "text"] = "Of the"
    with duckdb.connect() as connection:
        for name, table in tables.items():
            table.to_parquet(tmp_path / f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tmp_path}/{name}.parquet'"
            )
        assert_same_rows(
            job(spark, str(tmp_path)).toArrow(),
            pa.table(connection.sql(jobs.statement(job.__name__))),
        )
