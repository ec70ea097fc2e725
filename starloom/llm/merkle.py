"""A Merkle manifest of a corpus: one digest for all documents, and for each document a proof that it belongs.

Every document is a leaf. In each source, leaves stand in ascending order of doc_id, and runs of ``RUN`` consecutive nodes become
their common digest, level by level, until one is left; the sources' nodes, in order of their names, are joined in the same way to the root.

No leaves are sorted. The doc_ids of a source are bitmaps, one for each range of ``BITS`` ids, with a directory of how many ids all
earlier bitmaps hold. A leaf's place is that number plus the set bits before its own, a rank query. Leaves then meet in blocks of
``RUN ** LEVELS`` places and take the slot of an array that their place names, so a task holds one block and reduces ``LEVELS``
levels at once; two rounds of blocks serve 43 million documents of a source, three serve 280 thousand million.

``verify`` checks a copy of the corpus against its manifest. The copy's documents find their slots by the same rank queries, and
each one's digest is folded with its siblings up to a root.

Defined cases: nulls in any column have a mark of their own in a leaf; a null source is a source, ordered first; rows that share source and doc_id
share a leaf, the digest of their distinct digests in ascending order; rows with a null doc_id count as sharing one that comes first;
an empty table gives no rows; other columns are ignored. doc_id is an integer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.sequences import arrival_numbers
from starloom.operators.staging import stage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
LEVELS = 8
BITS = 1 << 15  # ids in a bitmap that bitmap_construct_agg builds
PROOF = pa.schema([("doc_id", pa.int64()), *[(name, pa.string()) for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root")],
                   ("verified", pa.bool_())])


def digest(nodes: Iterable[str]) -> str:
    """The sha256 of some digests, joined as hexadecimal text, in the same form."""
    return sha256("".join(nodes).encode()).hexdigest()


def leaf(fields: Sequence[str] = FIELDS) -> Column:
    """A row's digest: of each field its length in UTF-8 bytes, a colon and its value, or a dash for null."""
    values = [F.col(name).cast("string") for name in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def levels(nodes: list[str], most: int | None = None) -> list[list[str]]:
    """``nodes`` and every level above it, up to a single node or for ``most`` levels."""
    found = [nodes]
    while len(found[-1]) > 1 if most is None else len(found) <= most:
        below = found[-1]
        found.append([digest(below[k:k + RUN]) for k in range(0, len(below), RUN)])
    return found


def siblings(found: list[list[str]], slot: int) -> list[tuple[str, str]]:
    """The digests before and after a node in its run, at each of the levels ``found`` but the last."""
    pairs = []
    for nodes in found[:-1]:
        start = slot - slot % RUN
        pairs.append(("".join(nodes[start:slot]), "".join(nodes[slot + 1:start + RUN])))
        slot //= RUN
    return pairs


def fold(node: str, pairs: Iterable[tuple[str, str]]) -> str:
    """The root that a node and its siblings, level by level, lead to."""
    for before, after in pairs:
        node = digest((before, node, after))
    return node


def _range(doc_id: Column) -> Column:
    return F.coalesce(F.shiftright(doc_id, BITS.bit_length() - 1), F.lit(-(1 << 62)))


def _bit(doc_id: Column) -> Column:
    return F.coalesce(doc_id.bitwiseAND(BITS - 1), F.lit(0)).cast("long")


def _rank(bits: Column, at: Column) -> Column:
    """How many bits of a bitmap are set before the bit ``at``."""
    last = F.conv(F.hex(F.substring(bits, (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.bitmap_count(F.substring(bits, F.lit(1), (at / 8).cast("int"))) + F.bit_count(
        last.bitwiseAND((F.pow(F.lit(2), at % 8) - 1).cast("int")))


def _has(bits: Column, at: Column) -> Column:
    return _rank(bits, at + 1) > _rank(bits, at)


def id_bitmaps(leaves: DataFrame) -> DataFrame:
    """(group, range, bits, before, size): which doc_ids of a range a group has, how many come before, and how many there are in all.

    The directory is summed up over one short row for each bitmap. Bitmaps of few ids are nearly all zeros, which files and shuffles compress.
    """
    bitmaps = stage(leaves.sparkSession, leaves.groupBy("group", _range(F.col("doc_id")).alias("range")).agg(
        F.bitmap_construct_agg(_bit(F.col("doc_id"))).alias("bits")), "merkle-bitmaps")
    ranges = Window.partitionBy("group")
    directory = bitmaps.select("group", "range", F.bitmap_count("bits").alias("ids")).select(
        "group", "range", (F.sum("ids").over(ranges.orderBy("range")) - F.col("ids")).alias("before"), F.sum("ids").over(ranges).alias("size"))
    return bitmaps.join(directory, ["group", "range"])


def _block_levels(block: pa.Table, at_once: int) -> list[list[str]]:
    """All levels within a block, from its slots up. A group of several blocks is reduced by ``at_once`` levels, a single block to one node."""
    nodes = slots(block["place"].to_pylist(), block["digest"].to_pylist(), RUN ** at_once)
    return levels(nodes, None if block["size"][0].as_py() <= RUN ** at_once else at_once)


def _reduced(nodes: DataFrame, at_once: int) -> DataFrame:
    """(group, place, digest, size) of the nodes that the blocks of ``nodes``, with the same columns, become."""

    def reduce(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        size = -(-block["size"][0].as_py() // RUN ** at_once)
        return pa.table({"group": [key[0].as_py()], "place": [key[1].as_py()], "digest": _block_levels(block, at_once)[-1], "size": [size]})

    return nodes.groupBy("group", F.floor(F.col("place") / RUN ** at_once)).applyInArrow(
        reduce, "group string, place long, digest string, size long")


def slots(places: list[int], digests: list[str], n: int) -> list[str]:
    """The digests of a block of at most ``n`` in the slots that their places name. Different digests of one slot become one."""
    found: list[set[str]] = [set() for _ in range(max(place % n for place in places) + 1)]
    for place, node in zip(places, digests):
        found[place % n].add(node)
    return [next(iter(nodes)) if len(nodes) == 1 else digest(sorted(nodes)) for nodes in found]


def _tree(nodes: DataFrame, at_once: int, name: str) -> list[DataFrame]:
    """``nodes`` (group, place, digest, size) and the nodes after each round of blocks; the last has one node for each group."""
    size, found = nodes.agg(F.max("size")).first()[0] or 0, [nodes]
    while len(found) == 1 or size > 1:
        found.append(stage(nodes.sparkSession, _reduced(found[-1], at_once), name))
        size = -(-size // RUN ** at_once)
    return found


def _paths(tree: list[DataFrame], tops: DataFrame, at_once: int) -> DataFrame:
    """(group, place, path) for the nodes of the lowest blocks' round, from ``tops``, which has them for each group's one node.

    A path holds the siblings from a node up to the root, a pair of texts for each level.
    """
    for nodes in reversed(tree[1:-1]):
        def spread(below: pa.Table, above: pa.Table) -> pa.Table:
            path = [tuple(p.values()) for p in above["path"][0].as_py()]
            found = _block_levels(below, at_once)
            return pa.table({"group": below["group"], "place": below["place"], "path": pa.array(
                [[dict(zip(("before", "after"), p)) for p in siblings(found, place % RUN ** at_once) + path]
                for place in below["place"].to_pylist()], above["path"].type)})

        tops = nodes.groupBy("group", F.floor(F.col("place") / RUN ** at_once)).cogroup(tops.groupBy("group", "place")).applyInArrow(
            spread, "group string, place long, path array<struct<before:string,after:string>>")
    return tops


def verify(docs: DataFrame, copy: DataFrame | None = None, fields: Sequence[str] = FIELDS, at_once: int = LEVELS) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for each document of ``docs``.

    ``copy`` is another copy of the documents, by default ``docs`` itself; ``folded_root`` is the root that a
    document's leaf in the copy and the siblings in ``docs`` lead to, null where the copy lacks the document, and ``verified`` says
    whether that is the root. ``subroot`` is the node of the document's source and ``proof_sha256`` a digest of all siblings from leaf to root.
    Documents that only the copy has are not listed.
    """
    spark, alone = docs.sparkSession, copy is None
    # A letter before the name tells a null source from all others and sorts it first.
    named = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("-")).alias("group")
    found = lambda rows, original: rows.select(F.col("doc_id").cast("long").alias("doc_id"), named, leaf(fields).alias("digest"), F.lit(original).alias("original"))
    leaves = stage(spark, found(docs, True) if alone else found(docs, True).unionByName(found(copy, False)), "merkle-leaves")
    bitmaps = id_bitmaps(leaves.where("original"))
    bit = _bit(F.col("doc_id"))
    placed = stage(spark, leaves.withColumn("range", _range(F.col("doc_id"))).join(bitmaps.hint("shuffle_hash"), ["group", "range"]).where(
        F.col("original") | _has(F.col("bits"), bit)).select(
        "group", (F.col("before") + _rank(F.col("bits"), bit)).alias("place"), "size", "doc_id", "digest", "original"), "merkle-places")
    by_source = _tree(placed.where("original").select("group", "place", "digest", "size"), at_once, "merkle-nodes")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = stage(spark, arrival_numbers(by_source[-1].select("group", "digest"), ["group"], tasks), "merkle-sources")
    n_sources = ordered.count()
    whole = _tree(ordered.select(F.lit("").alias("group"), F.col("_n").alias("place"), "digest", F.lit(n_sources).cast("long").alias("size")), at_once, "merkle-root")
    root = (whole[-1].first() or {"digest": ""})["digest"]
    top = spark.createDataFrame([("", 0, [])], "group string, place long, path array<struct<before:string,after:string>>")
    source_paths = _paths([None, *whole], top, at_once).select(F.col("place").alias("_n"), "path")
    tops = ordered.join(source_paths, "_n").select("group", F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))
    paths = _paths(by_source, tops.drop("subroot"), at_once).join(tops.select("group", "subroot"), "group")

    def prove(below: pa.Table, above: pa.Table) -> pa.Table:
        path, subroot = [tuple(p.values()) for p in above["path"][0].as_py()], above["subroot"][0].as_py()
        mine = below.filter(below["original"])
        copies = mine if alone else below.filter(pc.invert(below["original"]))
        theirs: dict[int, set[str]] = {}
        for place, node in zip(copies["place"].to_pylist(), copies["digest"].to_pylist()):
            theirs.setdefault(place % RUN ** at_once, set()).add(node)
        found, rows = _block_levels(mine, at_once), {}
        for place, doc_id in zip(mine["place"].to_pylist(), mine["doc_id"].to_pylist()):
            slot = place % RUN ** at_once
            if slot not in rows:
                pairs = siblings(found, slot) + path
                held = theirs.get(slot)
                folded = fold(next(iter(held)) if len(held) == 1 else digest(sorted(held)), pairs) if held else None
                rows[slot] = (doc_id, found[0][slot], subroot, root, digest(before + after for before, after in pairs), folded, folded == root)
        return pa.table([pa.array(column, field.type) for column, field in zip(zip(*rows.values()), PROOF)], schema=PROOF)

    return placed.groupBy("group", F.floor(F.col("place") / RUN ** at_once)).cogroup(paths.groupBy("group", "place")).applyInArrow(
        prove, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
