"""Topic-level jobs equal their reference SQL run by DuckDB over the same table."""

import os

import duckdb
import pytest

from starloom import jobs
from starloom.sql import reference_sql
from tests import model


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW sale_messages AS SELECT * FROM read_parquet('{tables_dir}/sale_messages.parquet')")
    return model.norm_rows(con.execute(sql).fetchall())


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["resent_messages", "stream_late_messages", "stream_topic_archive",
                                  "topic_stream_source"])
def test_job_equals_reference_sql(spark, data_root, which, name):
    tables_dir = os.path.join(data_root, which)
    got = model.norm_rows([tuple(r) for r in getattr(jobs, name)(spark, tables_dir).collect()])
    assert got == _duck(tables_dir, reference_sql(name))
