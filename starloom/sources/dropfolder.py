"""The CSV drop folder: file selection, send order, and header-bound records.

A drop folder is read whole-file (one row per file: file_name, modified_at,
body), which is also the shape of a table of files. Selection and ordering are
Spark expressions over the file names. Splitting a body into records follows
RFC 4180 (quoted commas, doubled quotes and line breaks; a backslash is an
ordinary character; LF or CRLF; blank lines give no record; a leading
byte-order mark is dropped). That split is the one step Spark's CSV reader
cannot do here, because it binds cells by position while files may order
their headers differently; it runs as a small per-file helper in
``mapInPandas`` with Python's standard ``csv`` module. Each file is split where
it lies: no shuffle carries a body, and what a record needs to know of its
file follows from the file's name. Spark hands the bodies over line by line, so
that Python never holds a whole file, let alone the many of a batch.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.fields import SALE_FIELDS
from starloom.functions.keys import file_index_from_name, global_sale_id

FILE_NAME_PREFIX = "MOCK_DATA"
BOM = "﻿"

RECORD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("row_in_file", T.IntegerType()),
    T.StructField("modified", T.LongType()),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("n_cells", T.IntegerType()),
    T.StructField("n_header", T.IntegerType()),
])

HEADER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("has_bom", T.BooleanType()),
    T.StructField("crlf", T.BooleanType()),
])

# Records are emitted in chunks so a large file never builds one huge frame.
_CHUNK = 5000

# The per-file helpers below run in Python workers. They use only the standard
# library and pandas, so they are shipped by value and executors need no copy
# of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_drop_folder(spark: SparkSession, path: str, name_glob: str | None = None) -> DataFrame:
    """Every file of a folder read whole: file_name (decoded), modified_at, body."""
    reader = spark.read
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    df = reader.text(path, wholetext=True)
    return df.select(decoded_file_name(F.col("_metadata.file_name")).alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("modified_at"),
                     F.col("value").alias("body"))


def decoded_file_name(c: Column) -> Column:
    """File names in file metadata are URI-encoded; decode them, keeping a literal '+'."""
    return F.call_function("reflect", F.lit("java.net.URLDecoder"), F.lit("decode"),
                           F.replace(c, F.lit("+"), F.lit("%2B")), F.lit("UTF-8"))


def is_selected(file_name: Column) -> Column:
    """Names starting with 'MOCK_DATA', ending with '.csv' and containing '('; case matters."""
    return file_name.startswith(FILE_NAME_PREFIX) & file_name.endswith(".csv") & file_name.contains("(")


def select_files(files: DataFrame) -> DataFrame:
    """The selected files with the index written in their names."""
    chosen = files.where(is_selected(F.col("file_name")))
    return chosen.withColumn("file_index", file_index_from_name(F.col("file_name")))


def with_send_order(rows: DataFrame, selected: DataFrame) -> DataFrame:
    """``rows`` with send_order: the place of their file among the selected ones (1-based, code-point name order).

    The order is numbered over the names alone, by a distributed sort, and
    joined to ``rows``, so the list of names never gathers in one task. Every
    row's file is selected; the join is an outer one because Spark then never
    gathers ``rows`` to broadcast them, however small it takes them to be.
    """
    from starloom.operators.sequences import arrival_numbers

    names = selected.select("file_name").distinct()
    partitions = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = arrival_numbers(names, ["file_name"], partitions).select(
        "file_name", (F.col("_n") + 1).cast("int").alias("send_order"))
    return rows.join(order, "file_name", "left")


def require_files(selected: DataFrame) -> DataFrame:
    """Fail when no file is selected, instead of loading nothing."""
    if selected.select("file_name").isEmpty():
        raise ValueError("no CSV file in the drop folder matches the expected file names")
    return selected


def _lines(files: DataFrame) -> DataFrame:
    """Each file's lines with their line ends, in order and in one task; an empty file has one empty line.

    A carriage return alone ends a line too, else a file that has no other line end would be one line.
    """
    modified = F.unix_micros("modified_at") if "modified_at" in files.columns else F.lit(None).cast("bigint")
    body = F.coalesce("body", F.lit(""))
    return files.select("file_name", modified.alias("modified"), F.posexplode(F.split(body, r"(?<=\n)|(?<=\r)(?!\n)")).alias("place", "line"))


def _files(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, int, Iterator[str]]]:
    """Name, modification time and lines of each file. The lines are read as they are asked for."""
    def numbered() -> Iterator[tuple[int, str, int, str]]:
        number = 0
        for batch in batches:
            for name, modified, place, line in zip(batch["file_name"], batch["modified"], batch["place"], batch["line"]):
                number += place == 0
                yield number, name, modified, line

    for _, lines in groupby(numbered(), key=itemgetter(0)):
        first = next(lines)
        yield first[1], first[2], map(itemgetter(3), chain([first], lines))


def _rows(text: str | Iterator[str]) -> Iterator[list[str]]:
    """The rows of a file's text, given whole or as its lines."""
    lines = io.StringIO(text, newline="") if isinstance(text, str) else text
    csv.field_size_limit(2**31 - 1)  # a cell may be as long as its file
    for row in csv.reader(chain([next(lines, "").removeprefix(BOM)], lines)):
        if row:
            yield row


def _split_files(batches: Iterator[pd.DataFrame], fields: tuple[str, ...] | None) -> Iterator[pd.DataFrame]:
    for name, modified, lines in _files(batches):
        rows = _rows(lines)
        header = next(rows, None)
        if header is None:
            continue
        last = {h: i for i, h in enumerate(header)}
        names = list(last) if fields is None else None
        places = [last.get(f, sys.maxsize) for f in fields or last]
        out = []
        for n, row in enumerate(rows, start=1):
            cells = [row[i] if i < len(row) else None for i in places]
            out.append((name, n, modified, names, cells, len(row), len(header)))
            if len(out) >= _CHUNK:
                yield pd.DataFrame(out, columns=RECORD_SCHEMA.names)
                out = []
        if out:
            yield pd.DataFrame(out, columns=RECORD_SCHEMA.names)


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for name, _, lines in _files(batches):
        first = next(lines)
        header = next(_rows(chain([first], lines)), [])
        yield pd.DataFrame([(name, header, first.startswith(BOM), first.removeprefix(BOM).endswith("\r\n"))], columns=HEADER_SCHEMA.names)


def split_records(files: DataFrame, fields: tuple[str, ...] | None = SALE_FIELDS) -> DataFrame:
    """Header-bound records of each file: (file_name, row_in_file, modified, names, cells, n_cells, n_header).

    ``cells`` holds the texts of ``fields`` in that order, null where the header or a short record lacks one. With
    None it holds all cells the header names, and ``names`` those names (a repeated name keeps its last column). ``modified``
    is the file's modification time in microseconds.
    """
    return _lines(files).mapInPandas(partial(_split_files, fields=fields), RECORD_SCHEMA)


def file_headers(files: DataFrame) -> DataFrame:
    return _lines(files).mapInPandas(_headers, HEADER_SCHEMA)


def field_columns(empty_as_null: bool) -> list[Column]:
    """The 50 sale fields from each record's cells."""
    out = []
    for place, name in enumerate(SALE_FIELDS):
        cell = F.get("cells", F.lit(place))
        out.append((F.nullif(cell, F.lit("")) if empty_as_null else cell).alias(name))
    return out


def csv_records(selected: DataFrame) -> DataFrame:
    """Every record of the selected files with the 50 sale fields as text ('' as null)."""
    return split_records(selected).select("file_name", "row_in_file", *field_columns(empty_as_null=True))


def header_check(selected: DataFrame) -> DataFrame:
    """Per file: expected fields missing from the header, unexpected names, BOM, CRLF and
    counts of records, short records and long records."""
    recs = split_records(selected)
    counts = recs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("n_cells") < F.col("n_header")).alias("short_records"),
        F.count_if(F.col("n_cells") > F.col("n_header")).alias("long_records"),
    )
    expected = F.array(*[F.lit(f) for f in SALE_FIELDS])
    heads = file_headers(selected)
    missing = F.array_sort(F.array_except(expected, F.col("header")))
    extra = F.array_sort(F.filter(F.col("header"), lambda h: ~F.array_contains(expected, h)))
    return heads.join(counts, "file_name", "left").select(
        "file_name", missing.alias("missing"), extra.alias("extra"), "has_bom", "crlf",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("short_records"), F.lit(0)).cast("bigint").alias("short_records"),
        F.coalesce(F.col("long_records"), F.lit(0)).cast("bigint").alias("long_records"),
    )


def _stream_fields(record_id: Column) -> list[Column]:
    """What the producer adds to a record: its file's index and a sale id that is unique over all files."""
    index = file_index_from_name(F.col("file_name"))
    return [index.alias("stream_file_index"), global_sale_id(index, record_id).alias("stream_sale_id")]


def message_records(selected: DataFrame) -> DataFrame:
    """Records as the producer sends them: file_name, row_in_file, modified_at, stream_file_index,
    stream_sale_id and the 50 sale fields as text ('' kept)."""
    return split_records(selected).select(
        "file_name", "row_in_file", F.timestamp_micros("modified").alias("modified_at"),
        *_stream_fields(F.get("cells", F.lit(SALE_FIELDS.index("id")))), *field_columns(empty_as_null=False))


def json_messages(selected: DataFrame) -> DataFrame:
    """(file_name, row_in_file, stream_file_index, stream_sale_id, value) for every record.

    ``value`` is one flat JSON object of each header name and its cell text (null for a
    missing cell), then stream_file_index and stream_sale_id as JSON integers. Non-ASCII
    text is written as itself.
    """
    cells = F.map_from_arrays("names", "cells")
    encoded = split_records(selected, fields=None).select(
        "file_name", "row_in_file", *_stream_fields(F.element_at(cells, F.lit("id"))),
        F.to_json(cells, {"ignoreNullFields": "false"}).alias("_cells"))
    ids = F.format_string('"stream_file_index":%d,"stream_sale_id":%d}', "stream_file_index", "stream_sale_id")
    opened = F.when(F.col("_cells") == "{}", F.lit("{")).otherwise(F.expr("concat(substring(_cells, 1, length(_cells) - 1), ',')"))
    return encoded.withColumn("value", F.concat(opened, ids)).drop("_cells")


def csv_typed_records(selected: DataFrame, order: tuple[str, ...] = ("file_name", "row_in_file")) -> DataFrame:
    """Typed records of the selected files, as the loader types topic messages.

    Each record is treated like a message whose arrival position is ``order``
    (by default file name, which is the send order, then record). Only the rules that apply to
    file rows can reject one: a bad total and a U+0000 character.
    """
    from starloom.operators.records import type_records

    msgs = message_records(selected)
    text = msgs.withColumns({
        "stream_file_index": F.col("stream_file_index").cast("string"),
        "stream_sale_id": F.col("stream_sale_id").cast("string"),
        "_order": F.struct(*[F.col(c) for c in order]),
    })
    return type_records(text)
