"""Token ids of a corpus in compressed files from which single documents can be read.

Each document's ids, 32-bit little-endian numbers with an end mark after them, are one zstandard frame of their own. After the frames
of a file comes a skippable frame with the documents' ids (an Arrow stream) and last a seek table in the public seekable format: the sizes
of every frame and a checksum of its content. Any zstandard tool can decompress such a file as a whole, and ``read_tokens`` finds
and decompresses the frames of the documents asked for alone.

Documents lie in ascending order of doc_id, within files and from file to file. Tasks write files of about ``FILE_BYTES`` under names
never used before and report them in rows that Spark commits as the table ``index``. Only files named there count, so
a task that is lost, repeated or run twice at a time leaves no trace in the result.

Defined cases: a null or empty text has the end mark alone; a null doc_id comes first; repeated rows are written each, in order of
their texts; other columns are ignored; an empty table gives an index without files. The folder written to must be shared by all executors.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 0
FILE_BYTES = 256 << 20
BATCH_BYTES = 8 << 20  # of ids that a reading task holds at a time
KEPT_WORDS = 300_000  # whose ids a task remembers; further ones are encoded each time they come
SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1  # the format's magic numbers
CHECKSUMS = 1 << 7  # the seek table's flag for entries with checksums
ENTRY, HEAD, FOOT = struct.Struct("<III"), struct.Struct("<II"), struct.Struct("<IBI")

# Places where byte-level vocabularies always cut: before white space, and between a letter or digit and punctuation.
_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(rf"[{_BLANK}]*(?:[A-Za-z0-9]+(?=[!-/:-@\[-`{{-~])|[^{_BLANK}]+)|[{_BLANK}]+").findall
_UNSURE = re.compile("[\x1c-\x1f\u180e]").search  # white space to some libraries and none to others

# Byte-level vocabularies never cut between these letters, nor between them and one space before. They write each byte as one character:
# itself if it is visible, else the next one from U+0100 on.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af\u0400-\u0481"
_ONE_WORD = re.compile(f" ?[{_LETTERS}]+").fullmatch
_BYTES = dict(zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], map(chr, range(0x100, 0x144))))
_WRITTEN = {c: "".join(_BYTES.get(b, chr(b)) for b in c.encode()) for c in re.findall(f"[ {_LETTERS}]", "".join(map(chr, range(0x482))))}


class Remembered(dict):
    """What ``work_out`` gives for a text, kept for the first ``KEPT_WORDS`` texts."""

    def __init__(self, work_out: Callable[[str], bytes]):
        self.work_out = work_out

    def __missing__(self, text: str) -> bytes:
        found = self.work_out(text)
        if len(self) < KEPT_WORDS:
            self[text] = found
        return found


class Unsplittable(ValueError):
    """The text cannot be taken apart at its spaces: one has no word after it, or there are characters that may count as white space."""


class Encoder:
    """Texts to token ids. With a byte-level vocabulary, a word's ids are worked out once and remembered.

    Such a vocabulary cuts before every space that a word follows, so most texts are taken apart at their spaces, and only pieces not seen before
    are looked at more closely. Texts with other spaces are cut into words at once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        first = self.tokenizer.pre_tokenizer
        self.by_words = (self.tokenizer.normalizer is None and type(first).__name__ == "ByteLevel"
                         and first.use_regex and not first.add_prefix_space)
        self.model = self.tokenizer.model
        added = self.tokenizer.get_added_tokens_decoder().values()  # found before words are cut, so one of letters may lie in any word
        self.letters_by_model = self.by_words and all(re.search(f"[^ {_LETTERS}]", token.content) for token in added)
        self.words, self.pieces = Remembered(self._word), Remembered(self._after_space)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, text: str) -> bytes:
        """As ``_whole``. A word of letters goes to the vocabulary's model at once, as there is nothing to cut."""
        if not (self.letters_by_model and _ONE_WORD(text)):
            return self._whole(text)
        ids = [token.id for token in self.model.tokenize("".join(map(_WRITTEN.__getitem__, text)))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _in_words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, _WORDS(text)))

    def _after_space(self, piece: str) -> bytes:
        if piece.isalpha():
            return self._word(f" {piece}")
        if not piece or piece[0].isspace() or _UNSURE(piece):
            raise Unsplittable
        return self._in_words(f" {piece}")

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as 32-bit little-endian numbers, without an end mark."""
        for text in texts:
            first, *pieces = text.split(" ")
            try:
                if not self.by_words or _UNSURE(first):
                    raise Unsplittable
                yield self._in_words(first) + b"".join(map(self.pieces.__getitem__, pieces))
            except Unsplittable:
                yield self._in_words(text) if self.by_words and not _UNSURE(text) else self._whole(text)


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """The one encoder of all tasks of a worker process."""
    return Encoder(path)


class FrameFile:
    """A file of independent frames under ``folder``, complete once ``close`` has written its seek table."""

    def __init__(self, folder: str, part: int):
        files, place = FileSystem.from_uri(folder)
        files.create_dir(place, recursive=True)
        self.part, self.name = part, f"part-{part:06d}-{uuid4().hex}.zst"
        self.out = files.open_output_stream(f"{place}/{self.name}", compression=None)
        self.compress = zstandard.ZstdCompressor(write_checksum=False).compress
        self.doc_ids, self.entries, self.size, self.content = [], [], 0, 0

    def _put(self, frame: bytes, content: bytes) -> None:
        self.out.write(frame)
        self.entries.append(ENTRY.pack(len(frame), len(content), xxh64_intdigest(content) & 0xFFFFFFFF))
        self.size += len(frame)
        self.content += len(content)

    def add(self, doc_id: pa.Scalar, content: bytes) -> None:
        self._put(self.compress(content), content)
        self.doc_ids.append(doc_id)

    def close(self) -> pa.RecordBatch:
        """Finish the file; its row of the index."""
        doc_ids = pa.array([d.as_py() for d in self.doc_ids], self.doc_ids[0].type)
        table = pa.BufferOutputStream()
        with pa.ipc.new_stream(table, pa.schema([("doc_id", doc_ids.type)])) as stream:
            stream.write_batch(pa.record_batch([doc_ids], ["doc_id"]))
        listed = table.getvalue().to_pybytes()
        ids = self.content // 4
        self._put(HEAD.pack(SKIPPABLE, len(listed)) + listed, b"")
        entries = b"".join(self.entries)
        self.out.write(HEAD.pack(SEEK_TABLE, len(entries) + FOOT.size) + entries + FOOT.pack(len(self.entries), CHECKSUMS, SEEKABLE))
        self.out.close()
        return pa.record_batch([pa.array([self.name]), pa.array([self.part], pa.int32()), pa.array([ids]), doc_ids[:1], doc_ids[-1:]],
                               ["file", "part", "ids", "first_doc", "last_doc"])


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to ``folder``, a new one that all executors share.

    ``tokenizer_file`` is a vocabulary of the tokenizers library, by default one in TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = None
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], _encoder(path).encode(batch["text"].to_pylist())):
                target = target or FrameFile(f"{folder}/tokens", TaskContext.get().partitionId())
                target.add(doc_id, ids + end)
                if target.size >= file_bytes:
                    yield target.close()
                    target = None
        if target:
            yield target.close()

    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(write, f"file string, part int, ids long, first_doc {id_type}, last_doc {id_type}").write.parquet(f"{folder}/index")


class DamagedFrame(ValueError):
    """A frame's content does not have the checksum that the seek table gives."""


def read_frames(path: str, wanted: Collection | None = None) -> Iterator[tuple[object, int, bytes]]:
    """(doc_id, ids before it in the file, content) for the documents of a file, all or those whose doc_id is ``wanted``.

    Nothing but the frames of these documents is read and decompressed, apart from the two tables at the file's end.
    """
    files, place = FileSystem.from_uri(path)
    with files.open_input_file(place) as source:
        n_frames, _, magic = FOOT.unpack(source.read_at(FOOT.size, source.size() - FOOT.size))
        if magic != SEEKABLE:
            raise ValueError(f"{path} ends in no seek table")
        size = n_frames * ENTRY.size
        entries = np.frombuffer(source.read_at(size, source.size() - FOOT.size - size), "<u4").reshape(-1, 3).astype(np.int64)
        starts, before = (np.cumsum(entries[:, k]) - entries[:, k] for k in (0, 1))
        listed = source.read_at(int(entries[-1, 0]) - HEAD.size, int(starts[-1]) + HEAD.size)
        decompress = zstandard.ZstdDecompressor().decompress
        for k, doc_id in enumerate(pa.ipc.open_stream(listed).read_all()["doc_id"].to_pylist()):
            if wanted is None or doc_id in wanted:
                content = decompress(source.read_at(int(entries[k, 0]), int(starts[k])))
                if xxh64_intdigest(content) & 0xFFFFFFFF != entries[k, 2]:
                    raise DamagedFrame(f"frame {k} of {path}")
                yield doc_id, int(before[k]) // 4, content


def read_tokens(spark: SparkSession, folder: str, doc_ids: Collection | None = None) -> DataFrame:
    """(doc_id, start, ids) from the files that ``write_tokens`` left in ``folder``, for all documents or those in ``doc_ids``.

    ``ids`` are 32-bit little-endian numbers, the end mark included, and ``start`` is how many ids all documents before have.
    Running sums go over one row for each file.
    """
    index = spark.read.parquet(f"{folder}/index")
    earlier = Window.orderBy("part", F.col("first_doc").asc_nulls_first(), F.col("last_doc").asc_nulls_first(), "file").rowsBetween(
        Window.unboundedPreceding, -1)
    files = index.withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        files = files.where(F.exists(F.array(*map(F.lit, wanted)),
                                     lambda d: (F.col("first_doc").isNull() | (d >= F.col("first_doc"))) & (d <= F.col("last_doc"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = (batch["first_doc"].type, pa.int64(), pa.binary())

            def rows(*columns) -> pa.RecordBatch:
                return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "start", "ids"])

            for name, ids_before in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                found, held = [], 0
                for doc_id, before, content in read_frames(f"{folder}/tokens/{name}", wanted):
                    found.append((doc_id, ids_before + before, content))
                    held += len(content)
                    if held >= BATCH_BYTES:
                        yield rows(*zip(*found))
                        found, held = [], 0
                if found:
                    yield rows(*zip(*found))

    return files.repartition(max(1, index.count())).mapInArrow(
        read, f"doc_id {index.schema['first_doc'].dataType.simpleString()}, start long, ids binary")
