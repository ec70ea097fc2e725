"""Jobs over a folder of tables, one function per job, each taking (spark, tables_dir).

``tables_dir`` holds the input tables as Parquet: ``sale_messages`` (the
message topic), ``mock_files`` (the CSV drop folder, one row per file) and the
``wh_`` tables of a star stored by an earlier load. Each job returns a
DataFrame; jobs that load or write put their tables in a fresh folder under
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import audit, change_feed, clusters, fields_jobs, history, merge, quality, repair
from starloom.operators.records import topic_records
from starloom.operators.star import Star, build_star, build_table, SPECS
from starloom.plans import approx, reports
from starloom.sources.topic import read_topic
from starloom.workspace import new_run_dir

log = logging.getLogger(__name__)


def topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, f"{tables_dir}/sale_messages.parquet")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def loaded_star(spark: SparkSession, tables_dir: str) -> Star:
    """The star the topic loads into, built lazily from the topic's records (rejects take no part).

    Suits jobs that read one or two tables: each table decodes the topic itself.
    """
    return build_star(topic_records(topic(spark, tables_dir)))


def staged_star(spark: SparkSession, tables_dir: str) -> tuple[Star, DataFrame]:
    """The star built from typed records staged once (for jobs reading three or more tables).

    Returns the star and the staged records.
    """
    from starloom.operators.staging import staged_star_records
    records = staged_star_records(spark, topic_records(topic(spark, tables_dir)))
    return build_star(records), records


def _one_table(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return build_table(topic_records(topic(spark, tables_dir)), SPECS[name])
    job.__name__ = name
    job.__doc__ = f"The {name} table loaded from the whole topic."
    return job


dim_date = _one_table("dim_date")
dim_customer = _one_table("dim_customer")
dim_seller = _one_table("dim_seller")
dim_product = _one_table("dim_product")
dim_store = _one_table("dim_store")
dim_supplier = _one_table("dim_supplier")
fact_sales = _one_table("fact_sales")


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_sales(spark, tables_dir)


# Per-record typing views.
def clean_text_columns(spark, tables_dir):
    return fields_jobs.clean_text_columns(topic(spark, tables_dir))


def coerce_integer_columns(spark, tables_dir):
    return fields_jobs.coerce_integer_columns(topic(spark, tables_dir))


def coerce_double_columns(spark, tables_dir):
    return fields_jobs.coerce_double_columns(topic(spark, tables_dir))


def coerce_money_column(spark, tables_dir):
    return fields_jobs.coerce_money_column(topic(spark, tables_dir))


def parse_sale_dates(spark, tables_dir):
    return fields_jobs.parse_sale_dates(topic(spark, tables_dir))


def resolve_sale_id(spark, tables_dir):
    return fields_jobs.resolve_sale_id(topic(spark, tables_dir))


def entity_keys(spark, tables_dir):
    return fields_jobs.entity_keys(topic(spark, tables_dir))


def date_keys(spark, tables_dir):
    return fields_jobs.date_keys(topic(spark, tables_dir))


def store_keys(spark, tables_dir):
    return fields_jobs.store_keys(topic(spark, tables_dir))


def supplier_keys(spark, tables_dir):
    return fields_jobs.supplier_keys(topic(spark, tables_dir))


def json_decode(spark, tables_dir):
    from starloom.sources.topic import json_decode as decode
    return decode(topic(spark, tables_dir))


# Quality reports over the topic.
def message_field_profile(spark, tables_dir):
    return quality.message_field_profile(topic(spark, tables_dir))


def resent_messages(spark, tables_dir):
    return quality.resent_messages(topic(spark, tables_dir))


def message_counts_per_file(spark, tables_dir):
    return quality.message_counts_per_file(topic(spark, tables_dir))


def sale_id_collision_report(spark, tables_dir):
    return quality.sale_id_collision_report(topic(spark, tables_dir))


def store_key_collision_report(spark, tables_dir):
    return quality.store_key_collision_report(topic(spark, tables_dir))


def supplier_fallback_keys(spark, tables_dir):
    return quality.supplier_fallback_keys(topic(spark, tables_dir))


def overwritten_sales(spark, tables_dir):
    return quality.overwritten_sales(topic(spark, tables_dir))


def customer_attribute_changes(spark, tables_dir):
    return quality.customer_attribute_changes(topic(spark, tables_dir))


# Reports over the loaded star.
def monthly_category_sales(spark, tables_dir):
    return reports.monthly_category_sales(loaded_star(spark, tables_dir))


def daily_revenue(spark, tables_dir):
    return reports.daily_revenue(_fact(spark, tables_dir))


def top_products_by_revenue(spark, tables_dir):
    return reports.top_products_by_revenue(loaded_star(spark, tables_dir))


def customer_revenue(spark, tables_dir):
    return reports.customer_revenue(_fact(spark, tables_dir))


def seller_performance(spark, tables_dir):
    return reports.seller_performance(_fact(spark, tables_dir))


def store_country_revenue(spark, tables_dir):
    return reports.store_country_revenue(loaded_star(spark, tables_dir))


def supplier_revenue_share(spark, tables_dir):
    return reports.supplier_revenue_share(_fact(spark, tables_dir))


def pet_type_mix(spark, tables_dir):
    return reports.pet_type_mix(staged_star(spark, tables_dir)[0])


def customer_country_revenue(spark, tables_dir):
    return reports.customer_country_revenue(loaded_star(spark, tables_dir))


def weekday_sales(spark, tables_dir):
    return reports.weekday_sales(_fact(spark, tables_dir))


def monthly_running_revenue(spark, tables_dir):
    return reports.monthly_running_revenue(_fact(spark, tables_dir))


def category_month_growth(spark, tables_dir):
    return reports.category_month_growth(loaded_star(spark, tables_dir))


def product_rank_in_category(spark, tables_dir):
    return reports.product_rank_in_category(loaded_star(spark, tables_dir))


def cohort_retention(spark, tables_dir):
    return reports.cohort_retention(_fact(spark, tables_dir))


def age_band_order_value(spark, tables_dir):
    return reports.age_band_order_value(loaded_star(spark, tables_dir))


def rating_band_sales(spark, tables_dir):
    return reports.rating_band_sales(loaded_star(spark, tables_dir))


def total_price_mismatch(spark, tables_dir):
    return reports.total_price_mismatch(loaded_star(spark, tables_dir))


def unreferenced_dimension_rows(spark, tables_dir):
    return reports.unreferenced_dimension_rows(staged_star(spark, tables_dir)[0])


def star_wide_view(spark, tables_dir):
    return reports.star_wide_view(staged_star(spark, tables_dir)[0])


def approx_distinct_customers_by_month(spark, tables_dir):
    return approx.approx_distinct_customers_by_month(_fact(spark, tables_dir))


def approx_distinct_products_per_store(spark, tables_dir):
    return approx.approx_distinct_products_per_store(_fact(spark, tables_dir))


def approx_sale_total_quantiles(spark, tables_dir):
    return approx.approx_sale_total_quantiles(loaded_star(spark, tables_dir))


def approx_top_products(spark, tables_dir):
    return approx.frequent_products(_fact(spark, tables_dir))


# Rejects, counts and audits.
def reject_bad_records(spark, tables_dir, quarantine_dir: str | None = None):
    """Records that cannot be stored, with one reason each, written to a quarantine table."""
    out = quarantine_dir or new_run_dir(spark, "quarantine")
    quality.rejected_records(topic(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("msg_partition", "msg_offset", "reason")


def star_table_counts(spark, tables_dir):
    """Row counts of the seven loaded tables and of the rejected records.

    A table has one row per key that some loadable record names, so each count
    is a distinct count of that key over loadable records; all eight come from
    one aggregation over one decoding of the topic. Rejected records are
    excluded by a condition inside each count, not by a filter.
    """
    from pyspark.sql import functions as F
    from starloom.operators.star import SALES_STAR

    records = topic_records(topic(spark, tables_dir))
    ok = F.col("_reason").isNull()
    counts = [F.count_distinct(F.when(ok, F.col(dict((n, src) for n, src, _ in spec.columns)[spec.key[0]])))
              .alias(spec.name) for spec in SALES_STAR]
    counts.append(F.count_distinct(F.when(~ok, F.struct("msg_partition", "msg_offset"))).alias("rejected"))
    totals = records.agg(*counts)
    names = [s.name for s in SALES_STAR] + ["rejected"]
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {pairs}) AS (table_name, rows)")


def undated_sales(spark, tables_dir):
    return reports.undated_sales(topic_records(topic(spark, tables_dir)))


def stored_star(spark: SparkSession, tables_dir: str) -> Star:
    """The star an earlier load left, from the wh_ tables."""
    return Star(**{name: table(spark, tables_dir, f"wh_{name}") for name in SPECS})


def star_integrity_audit(spark, tables_dir):
    return audit.integrity_audit(stored_star(spark, tables_dir))


def star_merge_into_stored(spark, tables_dir, out_dir: str | None = None):
    """Merge the topic's star into the stored one, write all seven merged tables, return the fact."""
    out = out_dir or new_run_dir(spark, "merged-star")
    merged = merge.merge_star(stored_star(spark, tables_dir), staged_star(spark, tables_dir)[0])
    merge.write_star(merged, out)
    return spark.read.parquet(f"{out}/fact_sales")


def star_change_feed(spark, tables_dir, out_dir: str | None = None):
    """What merging the topic would change in the stored star; the changed rows are written whole, a folder for each table."""
    out = out_dir or new_run_dir(spark, "change-feed")
    return change_feed.write_change_feed(stored_star(spark, tables_dir), staged_star(spark, tables_dir)[0], out)


def stored_star_repair(spark, tables_dir, out_dir: str | None = None):
    """Write a repaired copy of the stored star that breaks no constraint; returns the log of repairs."""
    return repair.repair_star(stored_star(spark, tables_dir), out_dir or new_run_dir(spark, "repaired-star"))


def customer_history(spark, tables_dir):
    return history.customer_history(topic(spark, tables_dir))


def facts_as_sold(spark, tables_dir, out_dir: str | None = None):
    """Load the topic into a star with versioned dimensions; the facts name the versions valid when they were sold."""
    from starloom.operators.as_sold import load_with_history
    return load_with_history(topic(spark, tables_dir), out_dir or new_run_dir(spark, "star-with-history"))


def customer_email_clusters(spark, tables_dir):
    records = quality.loaded_records(topic(spark, tables_dir), ["customer_id", "customer_email"])
    return clusters.email_clusters(records)


def late_messages(spark, tables_dir):
    positions = topic(spark, tables_dir).select("msg_partition", "msg_offset", "msg_timestamp") \
        .dropDuplicates(["msg_partition", "msg_offset"])
    return history.late_messages(positions)


# The CSV drop folder, given as a table of files (file_name, modified_at, body).
def _drop_files(spark, tables_dir):
    from starloom.sources import dropfolder
    return dropfolder.require_files(dropfolder.select_files(table(spark, tables_dir, "mock_files")))


def csv_fileset_scan(spark, tables_dir):
    from starloom.sources import dropfolder
    files = _drop_files(spark, tables_dir).select("file_name", "file_index")
    return dropfolder.with_send_order(files, files)


def _messages_to_send(spark, tables_dir):
    """The drop folder's records as messages with their send order, encoded once and stored."""
    from starloom.operators.staging import stage
    from starloom.sources import dropfolder

    files = _drop_files(spark, tables_dir)
    return stage(spark, dropfolder.with_send_order(dropfolder.json_messages(files), files), "messages")


def csv_records(spark, tables_dir):
    from starloom.sources import dropfolder
    return dropfolder.csv_records(_drop_files(spark, tables_dir))


def file_provenance(spark, tables_dir):
    from starloom.sources import dropfolder
    recs = dropfolder.message_records(_drop_files(spark, tables_dir))
    return recs.select("file_name", "row_in_file", recs["stream_file_index"].alias("file_index"))


def global_sale_id(spark, tables_dir):
    from starloom.sources import dropfolder
    return dropfolder.message_records(_drop_files(spark, tables_dir)).select(
        "file_name", "row_in_file", "stream_sale_id")


def json_encode(spark, tables_dir):
    from starloom.sources import dropfolder
    return dropfolder.json_messages(_drop_files(spark, tables_dir)).select("file_name", "row_in_file", "value")


def csv_header_check(spark, tables_dir):
    from starloom.sources import dropfolder
    return dropfolder.header_check(_drop_files(spark, tables_dir))


# Streams over the topic. Each run takes a fresh folder under the checkpoint folder.
def _topic_stream(spark, tables_dir):
    from starloom.sources.tables import stream_place
    from starloom.sources.topic import read_topic_stream
    folder, file_name = stream_place(spark, f"{tables_dir}/sale_messages.parquet")
    return read_topic_stream(spark, folder, file_glob=file_name)


def _monitor(spark, tables_dir, outputs):
    from starloom.streaming import topic_streams
    run = new_run_dir(spark, "topic-monitor")
    return topic_streams.monitor_topic(spark, _topic_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint",
                                       outputs)


def topic_stream_source(spark, tables_dir):
    """The topic landed as a stream through Spark's exactly-once file sink, read back."""
    run = new_run_dir(spark, "topic-source")
    query = (
        _topic_stream(spark, tables_dir).writeStream.format("parquet")
        .option("path", f"{run}/landed").option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run}/landed")


def stream_topic_archive(spark, tables_dir):
    from starloom.streaming import topic_streams
    log = _monitor(spark, tables_dir, (topic_streams.ARCHIVE,))
    return topic_streams.read_archive(log).select(
        "msg_partition", "msg_offset", "msg_timestamp", "msg_value", "arrival_date")


def stream_file_message_counts(spark, tables_dir):
    from starloom.streaming import topic_streams
    return topic_streams.read_file_counts(_monitor(spark, tables_dir, (topic_streams.FILE_COUNTS,)))


def stream_hourly_message_rate(spark, tables_dir):
    from starloom.streaming import topic_streams
    return topic_streams.read_hourly(_monitor(spark, tables_dir, (topic_streams.RATES,)))


def stream_late_messages(spark, tables_dir):
    from starloom.streaming import topic_streams
    return topic_streams.read_late(_monitor(spark, tables_dir, ()))


def _star_stream(spark, tables_dir, with_daily: bool = False):
    from starloom.streaming import star_stream

    run = new_run_dir(spark, "star-stream")
    return star_stream.load_topic_stream(spark, _topic_stream(spark, tables_dir), f"{run}/star",
                                         f"{run}/checkpoint", with_daily_revenue=with_daily)


def stream_star_load(spark, tables_dir):
    return _star_stream(spark, tables_dir).table("fact_sales")


def star_compaction(spark, tables_dir, batches: int = 4):
    """Load the topic as a stream in several batches, compacting the star midway and at the end; returns the fact table.

    The topic is first landed in files by offset, so that each batch takes its share of them.
    """
    from starloom.sources.topic import read_topic_stream
    from starloom.streaming import star_stream

    run = new_run_dir(spark, "compacted-star")
    files = max(batches, int(spark.conf.get("spark.sql.shuffle.partitions")))
    topic(spark, tables_dir).repartitionByRange(files, "msg_offset").write.parquet(f"{run}/topic")
    stream = read_topic_stream(spark, f"{run}/topic", max_files_per_trigger=-(-files // batches))
    store = star_stream.load_topic_stream(spark, stream, f"{run}/star", f"{run}/checkpoint", compact_every=-(-batches // 2))
    star_stream.compact(store)
    return store.table("fact_sales")


def stream_customer_history(spark, tables_dir):
    """The customers' history after the topic has streamed in."""
    from starloom.streaming import history_stream

    run = new_run_dir(spark, "history-stream")
    return history_stream.read_history(
        history_stream.load_history_stream(spark, _topic_stream(spark, tables_dir), f"{run}/history", f"{run}/checkpoint"))


def stream_reject_quarantine(spark, tables_dir):
    return _star_stream(spark, tables_dir).quarantine()


def stream_daily_revenue(spark, tables_dir):
    from starloom.streaming import star_stream
    return star_stream.current_daily_revenue(_star_stream(spark, tables_dir, with_daily=True))


# Loading the star from the drop folder and in fixed-size batches.
def batch_star_load(spark, tables_dir, out_dir: str | None = None):
    """Load the selected CSV files into the seven tables in one batch; returns the fact table."""
    from starloom.sources import dropfolder
    from starloom.streaming.star_stream import StarStore

    from starloom.operators.staging import staged_star_records

    out = out_dir or new_run_dir(spark, "batch-star")
    records = staged_star_records(spark, dropfolder.csv_typed_records(_drop_files(spark, tables_dir)))
    store = StarStore(spark, out, "batch")
    store.write_batch(0, records, quarantine=dropfolder_quarantine(records))
    store.commit(0)
    return store.table("fact_sales")


def load_reconciliation(spark, tables_dir):
    """How many records of each CSV file the loaded star holds, lost to later ones or rejected."""
    from starloom.operators.reconciliation import reconcile_files
    from starloom.operators.staging import stage
    from starloom.sources import dropfolder

    files = _drop_files(spark, tables_dir)
    records = dropfolder.csv_typed_records(files).select("file_name", "sale_id", "t_sale_total_money", "_order", "_reason")
    return reconcile_files(files, stage(spark, records, "reconciliation"))


def csv_stream_star_load(spark, tables_dir):
    """Load the drop folder's files as a stream, the latest modified file winning; returns the fact table."""
    from starloom.streaming import csv_stream

    run = new_run_dir(spark, "csv-stream")
    files = csv_stream.file_table_stream(spark, tables_dir, "mock_files")
    return csv_stream.load_drop_folder_stream(spark, files, f"{run}/star", f"{run}/checkpoint").table("fact_sales")


def dropfolder_quarantine(records):
    from starloom.streaming.csv_stream import csv_quarantine
    return csv_quarantine(records)


def csv_to_topic(spark, tables_dir, topic_dir: str | None = None):
    """Publish every selected CSV record as one JSON message to a folder-backed topic.

    Returns the published messages: file, record, file index, global sale id and value.
    """
    from starloom.sinks.topic_sink import publish_to_folder

    msgs = _messages_to_send(spark, tables_dir)
    log.info("%d messages sent", publish_to_folder(spark, msgs, topic_dir or new_run_dir(spark, "topic")))
    return msgs.select("file_name", "row_in_file", "stream_file_index", "stream_sale_id", "value")


def load_star_through_topic(spark, tables_dir, root: str):
    """Publish the drop folder's records to a new topic under ``root`` and load the star from that topic alone.

    Returns the star's store. Run again with the same ``root``, it publishes the whole folder once more and loads on from
    where the stream stopped.
    """
    from starloom.sinks.topic_sink import publish_to_folder
    from starloom.sources.topic import read_topic_stream
    from starloom.streaming.star_stream import load_topic_stream

    log.info("%d messages sent", publish_to_folder(spark, _messages_to_send(spark, tables_dir), f"{root}/topic"))
    return load_topic_stream(spark, read_topic_stream(spark, f"{root}/topic"), f"{root}/star", f"{root}/checkpoint")


def csv_topic_star_load(spark, tables_dir):
    """The whole path, from CSV files over the topic to the star; returns the fact table."""
    return load_star_through_topic(spark, tables_dir, new_run_dir(spark, "csv-topic-star")).table("fact_sales")


def topic_publish(spark, tables_dir, topic_dir: str | None = None):
    """Publish the encoded CSV messages to a folder-backed topic; one row with the count sent."""
    from starloom.sinks.topic_sink import publish_to_folder

    msgs = _messages_to_send(spark, tables_dir)
    sent = publish_to_folder(spark, msgs, topic_dir or new_run_dir(spark, "topic"))
    return spark.createDataFrame([(sent,)], "messages bigint")


def incremental_star_batches(spark, tables_dir, batch_records: int = 10_000, out_dir: str | None = None):
    """Load the topic in arrival-order batches, checking integrity after each; returns the fact table."""
    from starloom.operators.incremental import load_in_batches
    from starloom.streaming.star_stream import StarStore

    out = out_dir or new_run_dir(spark, "incremental-star")
    records = topic_records(topic(spark, tables_dir).dropDuplicates(["msg_partition", "msg_offset"]))
    store = load_in_batches(spark, records, StarStore(spark, out, "batches"), batch_records)
    return store.table("fact_sales")


def jdbc_star_sink(spark, tables_dir, url: str, properties: dict[str, str], dialect: str = "postgresql"):
    """Upsert the star loaded from the topic into a database over JDBC; returns the fact read back.

    Needs a reachable database and its JDBC driver on the classpath.
    """
    from starloom.sinks import jdbc

    jdbc.create_star_tables(spark, url, properties)
    jdbc.upsert_batch(spark, staged_star(spark, tables_dir)[0], url, properties, dialect=dialect)
    return jdbc.read_fact(spark, url, properties)


def dimension_change_counts(spark, tables_dir):
    """Keys, changed keys and versions per dimension over the topic's loadable records."""
    _, records = staged_star(spark, tables_dir)
    return quality.dimension_change_counts(records)


def supplier_matches(spark, tables_dir):
    """Pairs of supplier keys whose names are equal or one typing error apart."""
    from starloom.operators.supplier_matches import supplier_matches as matches
    return matches(dim_supplier(spark, tables_dir))


def distinct_customers_any_period(spark, tables_dir, summaries_dir: str | None = None):
    """Write a summary for each sale date; returns sales and estimated customers of every period of whole months, read from these."""
    from starloom.plans import periods
    out = summaries_dir or new_run_dir(spark, "daily-summaries")
    return periods.customers_between_months(periods.write_daily_summaries(_fact(spark, tables_dir), out))


def products_bought_together(spark, tables_dir, min_customers: int = 10):
    from starloom.plans import baskets
    return baskets.products_bought_together(_fact(spark, tables_dir), min_customers)


def fact_lookup_by_customer(spark, tables_dir, out_dir: str | None = None):
    """Write a copy of the facts for lookups by customer and by date, with a report on the files that these read; returns its facts."""
    from starloom.operators.lookup_copy import LookupCopy
    copy = LookupCopy(spark, out_dir or new_run_dir(spark, "fact-lookup"))
    copy.write(_fact(spark, tables_dir))
    copy.shares_read().write.parquet(f"{copy.root}/shares_read")
    return copy.facts()


def revenue_as_reported(spark, tables_dir):
    from starloom.plans import as_reported
    return as_reported.revenue_as_reported(topic(spark, tables_dir))


def star_masked_copy(spark, tables_dir, secret: bytes | None = None, out_dir: str | None = None):
    """Write a copy of the loaded star without names and email addresses; returns its customers.

    Copies made under one ``secret`` can be joined by ``email_ref``. Without one, a secret is drawn for this copy and forgotten.
    """
    import secrets

    from starloom.operators import masked_copy
    return masked_copy.write_masked_copy(staged_star(spark, tables_dir)[0], secret or secrets.token_bytes(32),
                                         out_dir or new_run_dir(spark, "masked-star"))
