"""SQL the JDBC sink sends: table definitions and set-based upserts rendered from the table specs."""

from unittest.mock import MagicMock

import pytest

from starloom.operators.star import DIM_DATE, DIM_CUSTOMER, FACT_SALES
from starloom.sinks import jdbc
from starloom.sinks.jdbc import create_table_sql, upsert_sql


def test_create_table_sql():
    fact = create_table_sql(FACT_SALES)
    assert fact.startswith("CREATE TABLE IF NOT EXISTS fact_sales")
    assert "sale_id BIGINT NOT NULL" in fact and "sale_total_price NUMERIC(14,2)" in fact
    assert "store_key VARCHAR(512) NOT NULL" in fact
    assert "FOREIGN KEY (customer_id) REFERENCES dim_customer (customer_id)" in fact
    date = create_table_sql(DIM_DATE)
    assert "UNIQUE (full_date)" in date and "year_num SMALLINT NOT NULL" in date


def test_upserts():
    pg = upsert_sql(DIM_CUSTOMER, "stage")
    assert pg.startswith("INSERT INTO dim_customer (customer_id, first_name")
    assert "ON CONFLICT (customer_id) DO UPDATE SET first_name = EXCLUDED.first_name" in pg
    assert upsert_sql(DIM_DATE, "stage").endswith("ON CONFLICT (date_key) DO NOTHING")
    merge = upsert_sql(FACT_SALES, "stage", dialect="merge")
    assert merge.startswith("MERGE INTO fact_sales t USING stage s ON t.sale_id = s.sale_id WHEN MATCHED")
    assert "WHEN MATCHED" not in upsert_sql(DIM_DATE, "stage", dialect="merge")


def test_failed_batch_rolls_back_and_drops_its_staging_tables(monkeypatch):
    connections = []

    def connect(*_):
        connections.append(MagicMock())
        connections[-1].createStatement().execute.side_effect = run
        return connections[-1]

    def run(statement):
        ran.append(statement)
        if statement.startswith("INSERT INTO fact_sales"):
            raise RuntimeError("constraint violated")

    ran = []
    monkeypatch.setattr(jdbc, "_connection", connect)
    with pytest.raises(RuntimeError, match="constraint violated"):
        jdbc.upsert_batch(None, MagicMock(), "jdbc:none", {}, batch_id=7)
    upserts, drops = connections
    assert upserts.rollback.called and not upserts.commit.called
    assert drops.commit.called
    assert ran[-7:] == [f"DROP TABLE IF EXISTS {jdbc.stage_name(spec, 7)}" for spec in jdbc.SALES_STAR]
    assert all(c.close.called for c in connections)
