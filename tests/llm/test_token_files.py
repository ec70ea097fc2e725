"""Token files against the tokenizer itself, and exact round trips."""

import os
import random
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY_FILE)
ODD_LETTERS = " \t\n\r\x0b\x1c\x1f\x85\xa0 ᠎　aZé9²½٣!,'_`~^-中́​st're"
TOKENIZER = Tokenizer.from_file(PATH)


def ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def test_remembered_words_change_no_id(monkeypatch):
    draw = random.Random(3)
    texts = ["".join(draw.choices(ODD_LETTERS, k=draw.randint(0, 12))) for _ in range(4000)]
    whole = TOKENIZER.encode_batch(texts, add_special_tokens=False)
    for kept in (token_files.KEPT_WORDS, 10):
        monkeypatch.setattr(token_files, "KEPT_WORDS", kept)
        assert list(token_files.Encoder(PATH).encode(texts)) == [np.array(w.ids, "<u4").tobytes() for w in whole]


def test_words_of_letters_need_the_model_alone(monkeypatch):
    """All letters that go to the model directly, in made-up words, give the tokenizer's own ids without a call of it."""
    draw = random.Random(5)
    letters = [c for c in token_files._WRITTEN if c != " "]
    texts = [" ".join("".join(draw.choices(letters, k=draw.randint(1, 9))) for _ in range(20)) for _ in range(200)] + letters
    encoder = token_files.Encoder(PATH)
    monkeypatch.setattr(encoder, "_whole", None)
    assert list(encoder.encode(texts)) == [np.array(ids(text), "<u4").tobytes() for text in texts]


def test_added_words_are_still_found(tmp_path):
    """A made-up vocabulary with an added token of letters, which is found inside words."""
    own = Tokenizer.from_file(PATH)
    own.add_tokens(["cat"])
    own.save(f"{tmp_path}/own.json")
    text = "the concatenated cat sat"
    assert list(token_files.Encoder(f"{tmp_path}/own.json").encode([text])) == [
        np.array(own.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Rows with odd texts, a null and a repeated doc_id, and the folder with their tokens."""
    draw = random.Random(4)
    rows = [(k * 7, " ".join(draw.choices(["the", "cat", "sat", "\n", "42"], k=draw.randint(1, 400))), "x") for k in range(300)]
    rows += [(None, "no id", None), (5000, None, "x"), (5001, "", "x"), (5002, "long " * 50_000, "x"), (14, "again", "x"), (5001, "", "x")]
    folder = f"{tmp_path_factory.mktemp('tokens')}/corpus"
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    token_files.write_tokens(docs, folder, file_bytes=2000)
    return rows, folder


def test_read_back(spark, written):
    rows, folder = written
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        found = [*ids(text), token_files.END_ID]
        expected.append((doc_id, start, struct.pack(f"<{len(found)}I", *found)))
        start += len(found)
    got = sorted(((r[0], r[1], bytes(r[2])) for r in token_files.read_tokens(spark, folder).collect()), key=lambda r: r[1])
    assert got == expected
    assert spark.read.parquet(f"{folder}/index").count() > 3
    some = {(r[0], r[1], bytes(r[2])) for r in token_files.read_tokens(spark, folder, [7, 14, 5002, 123456]).collect()}
    assert some == {e for e in expected if e[0] in (7, 14, 5002)}


def test_frames_are_independent_and_checked(written):
    _, folder = written
    path = next(entry.path for entry in os.scandir(f"{folder}/tokens") if entry.name.endswith(".zst"))
    frames = list(token_files.read_frames(path))
    with open(path, "rb") as file:
        data = bytearray(file.read())
    data[4] ^= 0xFF  # in the first frame
    damaged = f"{folder}/damaged.zst"
    with open(damaged, "wb") as file:
        file.write(data)
    last = frames[-1][0]
    assert len(frames) > 1 and list(token_files.read_frames(damaged, {last})) == [f for f in frames if f[0] == last]
    with pytest.raises(Exception):
        list(token_files.read_frames(damaged))


def test_strings_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([("b", "two"), ("a", "one")], "doc_id string, text string")
    token_files.write_tokens(docs, f"{tmp_path}/named")
    assert [r.doc_id for r in token_files.read_tokens(spark, f"{tmp_path}/named").orderBy("start").collect()] == ["a", "b"]
    token_files.write_tokens(docs.limit(0), f"{tmp_path}/none")
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0
