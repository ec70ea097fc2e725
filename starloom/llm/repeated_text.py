"""Removing text that an earlier document already holds, found by a Burrows-Wheeler transform.

A byte goes if it lies in a string of ``MATCH_BYTES`` bytes that also starts in a document with a smaller doc_id. No task
could sort the suffixes of a whole corpus, so texts are first cut where equal strings are cut alike: the windows of
``MATCH_BYTES`` bytes are grouped into pieces by the smallest hash of the short grams inside them. Equal windows have the
same smallest gram, so

1. only pieces whose gram occurs in two documents or more can repeat; to find those, grams travel as packed numbers;
2. equal windows meet in one bucket of pieces. A gram that is common in many surroundings can fill its bucket. The pieces
   of such a bucket are cut once more, by the longest gram there is, a whole window, and dealt out to buckets anew.

Every bucket is transformed as a whole. Starting from single bytes, each round extends all intervals of the transform backward by a byte;
a boundary that appears in round n separates neighbours whose common prefix is n bytes. The rounds stop at the
minimum length, when every interval still whole is one repeated string. Its owner is the smallest doc_id
that holds it, and it is removed from all others.

Defined cases: a null text counts as empty; texts shorter than a match stay; a copy of an earlier text goes entirely;
doc_id must be unique and not null; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.joins import join_measured
from starloom.llm.words import repeated
from starloom.operators.staging import stage

MATCH_BYTES = 50
GRAM_BYTES = 24  # long enough that few grams are common by chance, short enough that few are smallest
BUCKET_BYTES = 2 << 20
FULL_BUCKET_BYTES = 2 * BUCKET_BYTES  # more than this is never transformed in one task
SHARE_BYTES = 16 << 20  # of text, whose grams are compared by one task
HELD_GRAMS = 1 << 20  # collected in a task before they are dealt out
CODE_BYTES = 5  # tells the grams of a share apart; a mix-up would only compare more pieces
_CHUNK = 1 << 20
TEXT_END, BUCKET_END = 256, 257  # symbols that no byte equals
_FACTOR = 0x9E3779B97F4A7C15


def _smallest_grams(text: np.ndarray) -> np.ndarray:
    """For each window of MATCH_BYTES the smallest hash of its grams."""
    one, two_on, four_on = (np.uint64(pow(_FACTOR, n, 1 << 64)) for n in (1, 2, 4))
    eight_on = np.uint64(pow(_FACTOR, 8, 1 << 64))
    two = text[:-1] * one + text[1:]
    four = two[:-2] * two_on + two[2:]
    eight = four[:-4] * four_on + four[4:]
    hashes = (eight[:-16] * eight_on + eight[8:-8]) * eight_on + eight[16:]  # of GRAM_BYTES bytes
    hashes ^= hashes >> np.uint64(31)
    hashes *= one
    hashes ^= hashes >> np.uint64(29)
    width, grams = 1, MATCH_BYTES - GRAM_BYTES + 1
    while 2 * width <= grams:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    return np.minimum(hashes[:len(hashes) - (grams - width)], hashes[grams - width:])


def pieces(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of a text: their grams' hashes, their starts, and the ends of their windows' starts."""
    found = []
    for at in range(0, max(0, len(text) - MATCH_BYTES + 1), _CHUNK):  # a piece may be cut anywhere between windows
        low = _smallest_grams(np.frombuffer(text, np.uint8)[at:at + _CHUNK + MATCH_BYTES - 1].astype(np.uint64))
        starts = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        found.append((low[starts].view(np.int64), starts + at, np.r_[starts[1:], len(low)] + at))
    return tuple(map(np.concatenate, zip(*found))) if found else tuple(np.empty(0, np.int64) for _ in range(3))


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix starts in order of at least their first MATCH_BYTES symbols, by doubling the length compared."""
    length, bits = 7, 9  # so many symbols fill a number
    padded = np.r_[text, np.zeros(length, text.dtype)].astype(np.int64)
    keys = padded[:len(text)].copy()
    for k in range(1, length):
        keys = (keys << bits) | padded[k:len(text) + k]
    while True:
        order = np.argsort(keys)
        if length >= MATCH_BYTES:
            return order
        ordered = keys[order]
        rank = np.zeros(len(text) + length, np.int64)
        rank[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
        keys = rank[:len(text)] * (len(text) + 1) + rank[length:]
        length *= 2


def repeated_intervals(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts in order, and for each the number of its interval: suffixes share one if their first MATCH_BYTES symbols agree.

    The last symbol must occur only once, so that no suffix runs on past the end.
    """
    order = _sorted_suffixes(text)
    transform = text[order - 1]  # the symbol before each suffix; the first suffix has the last one
    back = np.argsort(transform, kind="stable")  # from a suffix to the one a symbol shorter
    first = transform[back]
    boundary = np.r_[True, first[1:] != first[:-1]]
    undecided = np.flatnonzero(~boundary)  # a boundary stays one, so only the others are looked at again
    shorter, before = back[undecided], back[undecided - 1]
    for _ in range(MATCH_BYTES - 1):
        interval = np.cumsum(boundary, dtype=np.int32)
        same = interval[shorter] == interval[before]
        boundary[undecided[~same]] = True
        undecided, shorter, before = undecided[same], shorter[same], before[same]
    return order, np.cumsum(boundary, dtype=np.int32)


def window_owners(texts: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each window of each text the smallest owner of any text that holds the same window."""
    sizes = np.array([len(t) for t in texts])
    text = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16)
    text[np.cumsum(sizes + 1) - 1] = TEXT_END
    text[-1] = BUCKET_END
    windows = np.arange(len(text)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1) <= np.repeat(sizes, sizes + 1) - MATCH_BYTES
    order, interval = repeated_intervals(text)
    of = np.where(windows, np.repeat(owners, sizes + 1), np.iinfo(np.int64).max)[order]
    starts = np.flatnonzero(np.r_[True, interval[1:] != interval[:-1]])
    lowest = np.empty(len(text), np.int64)
    lowest[order] = np.repeat(np.minimum.reduceat(of, starts), np.diff(np.r_[starts, len(text)]))
    return [part[:size - MATCH_BYTES + 1] for part, size in zip(np.split(lowest, np.cumsum(sizes + 1)[:-1]), sizes)]


def _owned_runs(bucket: pd.DataFrame) -> pd.DataFrame:
    """(gram, piece, starts, ends, owners): runs of windows with one owner, for each distinct piece that a later document holds."""
    bucket = bucket.groupby(["gram", "piece"], as_index=False).agg({"owner": "min", "last": "max", "text": "first"})
    alone = ~bucket["gram"].duplicated(keep=False)
    rows = [(g, p, [0], [len(t) - MATCH_BYTES + 1], [o])
            for g, p, t, o, last in bucket.loc[alone, ["gram", "piece", "text", "owner", "last"]].itertuples(index=False) if o < last]
    shared = bucket[~alone]
    if len(shared):
        found = window_owners(shared["text"].tolist(), shared["owner"].to_numpy(np.int64))
        for gram, piece, last, owners in zip(shared["gram"], shared["piece"], shared["last"], found):
            starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            ends, held = np.r_[starts[1:], len(owners)], owners[starts]
            if (held < last).any():
                rows.append((gram, piece, starts[held < last], ends[held < last], held[held < last]))
    return pd.DataFrame(rows, columns=["gram", "piece", "starts", "ends", "owners"])


def _stage(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` and free its shuffle files at once: they hold whole texts, and the stored table replaces them."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return stage(df.sparkSession, df, name)
    finally:
        conf.set(key, before)


def _codes(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A gram's hash as two independent numbers: one to deal it out by, and one of CODE_BYTES bytes to know it by."""
    mixed = grams.view(np.uint64) * np.uint64(_FACTOR)
    return (mixed >> np.uint64(8 * CODE_BYTES)).astype(np.int64), (mixed & np.uint64((1 << 8 * CODE_BYTES) - 1)).view(np.int64)


def _packed(codes: np.ndarray) -> bytes:
    return codes.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES].tobytes()  # the low bytes come first


def _unpacked(codes: bytes) -> np.ndarray:
    wide = np.zeros((len(codes) // CODE_BYTES, 8), np.uint8)
    wide[:, :CODE_BYTES] = np.frombuffer(codes, np.uint8).reshape(-1, CODE_BYTES)
    return wide.view(np.int64).ravel()


def _starts(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])


def _dealt(ids: list[int], grams: list[np.ndarray], n_shares: int) -> pa.RecordBatch:
    """(share, ids, codes): the grams of some documents, packed by the share of all grams they belong to.

    Of each gram only two documents go to its share, which is enough to tell there that it is common. Further documents go
    to shares of their own, numbered below zero, so that no share grows with the number of documents that hold one gram.
    """
    doc = np.repeat(np.array(ids, np.int64), [len(g) for g in grams])
    gram = np.concatenate(grams)
    order = np.argsort(gram, kind="stable")
    doc, gram = doc[order], gram[order]
    further = np.r_[False, False, gram[2:] == gram[:-2]][:len(gram)]
    spread, code = _codes(gram)
    share = np.where(further, -1 - doc % n_shares, spread % n_shares)
    order = np.lexsort((doc, share))
    doc, code, share = doc[order], code[order], share[order]
    cuts = [*_starts(share).tolist(), len(share)]
    return pa.RecordBatch.from_arrays([
        pa.array(share[cuts[:-1]]), pa.array([doc[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
        pa.array([_packed(code[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())], ["share", "ids", "codes"])


def _common(share: pd.DataFrame) -> pd.DataFrame:
    """(doc_id, code): which grams of a share each document has in common with another."""
    doc, code = np.frombuffer(b"".join(share["ids"]), np.int64), _unpacked(b"".join(share["codes"]))
    if share["share"].iloc[0] >= 0:
        again = repeated(code)
        doc, code = doc[again], code[again]
    return pd.DataFrame({"doc_id": doc, "code": code})


RUNS = "gram long, piece long, starts array<long>, ends array<long>, owners array<long>"


def _with_buckets(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a column ``_bucket``, which all pieces of a gram share."""
    size = pieces.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return pieces.withColumn("_bucket", F.pmod(F.xxhash64("gram"), F.lit(size // BUCKET_BYTES + 1)))


def _runs_of_full_buckets(pieces: DataFrame) -> DataFrame:
    """What ``_owned_runs`` finds, from buckets of single windows.

    A window is dealt out once however many pieces hold it, so these buckets are even. What they find goes back to the windows' pieces.
    """
    pieces = _stage(pieces.groupBy("gram", "piece").agg(F.min("owner").alias("owner"), F.max("last").alias("last"), F.first("text").alias("text")),
                    "crowded-pieces")
    starts = F.explode(F.sequence(F.lit(0), F.octet_length("text") - MATCH_BYTES)).alias("at")
    windows = pieces.select("*", starts).withColumn("text", F.substring("text", F.col("at") + 1, F.lit(MATCH_BYTES)))
    window = F.xxhash64("text").alias("window"), F.xxhash64(F.lit(1), "text").alias("window_piece")
    distinct = _stage(windows.groupBy("text").agg(F.min("owner").alias("owner"), F.max("last").alias("last")).where(
        F.col("owner") < F.col("last")).select(window[0].alias("gram"), window[1].alias("piece"), "owner", "last", "text"), "crowded-windows")
    owned = _stage(_with_buckets(distinct).groupBy("_bucket").applyInPandas(_owned_runs, RUNS).select(
        F.col("gram").alias("window"), F.col("piece").alias("window_piece"), F.col("owners")[0].alias("window_owner")), "crowded-owners")
    found = join_measured(windows.select("gram", "piece", "last", F.col("at").cast("long").alias("at"), *window), owned, ["window", "window_piece"], "inner")
    runs = F.collect_list(F.struct("at", "window_owner")).alias("runs")
    return found.where(F.col("window_owner") < F.col("last")).groupBy("gram", "piece").agg(runs).select(
        "gram", "piece", F.col("runs.at").alias("starts"), F.transform("runs.at", lambda at: at + 1).alias("ends"), F.col("runs.window_owner").alias("owners"))


def repeated_spans(texts: DataFrame, n_bytes: int) -> DataFrame:
    """(doc_id, spans): where windows start that an earlier document of ``texts`` (doc_id long, text binary) holds.

    ``n_bytes`` is about how long the texts are together; it sets into how many shares the grams are dealt.
    """
    n_shares = n_bytes // SHARE_BYTES + 1

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                found.append(np.unique(pieces(text.as_py())[0]))
                held += len(found[-1])
                if held >= HELD_GRAMS:
                    yield _dealt(ids, found, n_shares)
                    ids, found, held = [], [], 0
        if held:
            yield _dealt(ids, found, n_shares)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pieces of common grams; equal ones of a batch carry their text once, with the smallest and largest doc_id."""
        for batch in batches:
            places, parts, owners, lasts, hashes, known = [], [], [], [], [], {}
            for doc_id, text, codes in zip(batch["doc_id"].to_pylist(), batch["text"], batch["codes"]):
                text = text.as_py()
                low, starts, ends = pieces(text)
                kept = np.isin(_codes(low)[1], codes.values.to_numpy())
                low, starts, ends = low[kept], starts[kept], ends[kept]
                places.append((np.full(len(low), doc_id), starts, low))
                for gram, a, b in zip(low.tolist(), starts.tolist(), ends.tolist()):
                    part = text[a:b + MATCH_BYTES - 1]
                    hashes.append(xxh64_intdigest(part))
                    at = known.setdefault((gram, hashes[-1]), len(parts))
                    new = at == len(parts)
                    parts.append(part if new else None)
                    owners.append(doc_id if new else None)
                    lasts.append(doc_id if new else None)
                    owners[at], lasts[at] = min(owners[at], doc_id), max(lasts[at], doc_id)
            if parts:
                doc, at, gram = map(np.concatenate, zip(*places))
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc), pa.array(at), pa.array(gram), pa.array(np.array(hashes, np.uint64).view(np.int64)),
                    pa.array(owners, pa.int64()), pa.array(lasts, pa.int64()), pa.array(parts, pa.binary())],
                    ["doc_id", "at", "gram", "piece", "owner", "last", "text"])

    wanted = texts.mapInArrow(grams, "share long, ids binary, codes binary").groupBy("share").applyInPandas(
        _common, "doc_id long, code long").groupBy("doc_id").agg(F.collect_list("code").alias("codes"))
    found = _stage(texts.join(wanted, "doc_id").select("doc_id", "text", "codes").mapInArrow(
        cut, "doc_id long, at long, gram long, piece long, owner long, last long, text binary"), "text-pieces")
    carried = found.where(F.col("text").isNotNull()).select("gram", "piece", "owner", "last", "text")
    carried = _with_buckets(carried)
    full = _stage(carried.groupBy("_bucket").agg(F.sum(F.octet_length("text")).alias("_bytes")).where(
        F.col("_bytes") > FULL_BUCKET_BYTES).select("_bucket"), "full-buckets")
    crowded = not full.isEmpty()
    runs = (join_measured(carried, full, "_bucket", "left_anti") if crowded else carried).groupBy("_bucket").applyInPandas(_owned_runs, RUNS)
    if crowded:
        runs = runs.unionByName(_runs_of_full_buckets(join_measured(carried, full, "_bucket", "left_semi")))
    # A piece has one row of runs, so an occurrence meets one row at most, however many documents hold its piece.
    repeats = found.select("doc_id", "at", "gram", "piece").join(_stage(runs, "text-runs"), ["gram", "piece"])
    earlier = F.filter(F.arrays_zip("starts", "ends", "owners"), lambda run: run["owners"] < F.col("doc_id"))
    spans = F.transform(earlier, lambda run: F.struct((F.col("at") + run["starts"]).alias("start"), (F.col("at") + run["ends"]).alias("end")))
    return _stage(repeats.select("doc_id", spans.alias("spans")).where(F.size("spans") > 0).groupBy("doc_id").agg(
        F.flatten(F.collect_list("spans")).alias("spans")), "text-spans")


def _removed(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The byte ranges that windows starting in ``spans`` cover, joined where they touch."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        end += MATCH_BYTES - 1
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document; ``kept`` is what remains of its text, in bytes."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    # Whole copies are settled by a digest, so that their text is not searched.
    digests = _stage(texts.select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("_digest"), F.octet_length("text").alias("_size")), "text-digests")
    firsts = digests.groupBy("_digest").agg(F.min("doc_id").alias("_first"))
    copies = _stage(digests.join(firsts, "_digest").where(F.col("doc_id") > F.col("_first")).select(
        "doc_id", F.lit(True).alias("_copy")), "text-copies")
    n_bytes = digests.agg(F.sum("_size")).first()[0] or 0
    spans = repeated_spans(join_measured(texts.where(F.octet_length("text") >= MATCH_BYTES), copies, "doc_id", "left_anti"), n_bytes)

    def remove(text: bytes, copy: bool, spans) -> tuple[int, int, int, bytes]:
        if copy:
            gone = [(0, len(text))] if len(text) >= MATCH_BYTES else []
        else:
            gone = _removed([(s["start"], s["end"]) for s in spans]) if spans is not None else []
        ends = [0, *(x for span in gone for x in span), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))
        return len(text), len(text) - len(kept), len(gone), kept

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def removed(text: pd.Series, copy: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([remove(t, c, s) for t, c, s in zip(text, copy, spans)], columns=["n_bytes", "n_removed", "n_spans", "kept"])

    marks = spans.join(copies, "doc_id", "full_outer")
    return texts.join(marks, "doc_id", "left").select(
        "doc_id", removed("text", F.coalesce("_copy", F.lit(False)), "spans").alias("_r")).select("doc_id", "_r.*")
