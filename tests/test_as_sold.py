"""Facts and their versions against a walk over the records in arrival order."""

from collections import defaultdict

from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators.as_sold import VERSIONED, version_column
from starloom.operators.quality import loaded_records
from starloom.operators.star import FACT_SALES
from tests import model


def test_versions_are_those_of_the_record_sold(spark, odd_dir, tmp_path):
    root = str(tmp_path / "star")
    facts = jobs.facts_as_sold(spark, odd_dir, root)
    assert model.norm_rows([tuple(r) for r in facts.select(*FACT_SALES.names).collect()]) == \
        model.norm_rows([tuple(r) for r in jobs.fact_sales(spark, odd_dir).collect()])

    columns = [F.struct(*[F.col(source).cast(kind).alias(name) for name, source, kind in spec.columns]).alias(spec.name) for spec in VERSIONED]
    records = loaded_records(jobs.topic(spark, odd_dir), [*columns, "sale_id", "_order"]).collect()
    before, number, sold, runs = {}, defaultdict(int), {}, set()
    for record in sorted(records, key=lambda r: tuple(r._order)):
        found = []
        for spec in VERSIONED:
            key, *attributes = map(repr, record[spec.name])
            if before.get((spec.name, key)) != attributes:
                before[spec.name, key] = attributes
                number[spec.name, key] += 1
                runs.add((spec.name, key, number[spec.name, key], *attributes))
            found.append(number[spec.name, key])
        sold[record.sale_id] = found
    assert {r.sale_id: [r[version_column(spec)] for spec in VERSIONED] for r in facts.collect()} == sold
    assert any(max(found) > 1 for found in sold.values())
    stored = {(spec.name, repr(r[0]), r[1], *map(repr, r[2:-2])) for spec in VERSIONED for r in spark.read.parquet(f"{root}/{spec.name}").collect()}
    assert stored == runs

    customers = spark.read.parquet(f"{root}/dim_customer").withColumn("is_current", F.col("valid_to").isNull())
    assert model.norm_rows([tuple(r) for r in customers.collect()]) == model.norm_rows([tuple(r) for r in jobs.customer_history(spark, odd_dir).collect()])
