"""The Merkle manifest against one built in memory."""

import random
from hashlib import sha256

import pytest

from starloom.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string, digest string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes):
    """The root over ``nodes`` and each one's siblings, before and after it, on every level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(places):
            first = at - at % 3
            proofs[k].append((nodes[first:at], nodes[at + 1:first + 3]))
            places[k] = at // 3
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], proofs


def manifest(rows, copy):
    sources = {}
    for row in sorted(rows):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([leaf(r) for r in sources[name]]) for name in names]
    root, above = tree([t[0] for t in trees])
    held, found = {r[0]: leaf(r) for r in copy}, {}
    for name, (subroot, proofs), path in zip(names, trees, above):
        for row, proof in zip(sources[name], proofs):
            node = held.get(row[0])
            for before, after in proof + path if node else ():
                node = digest(*before, node, *after)
            found[row[0]] = (leaf(row), subroot, root, digest(*[s for b, a in proof + path for s in b + a]), node, node == root)
    return found


@pytest.mark.parametrize("at_once", [1, 2, merkle.LEVELS])
def test_against_a_tree_in_memory(spark, at_once):
    """Also where blocks are so low that sources need several rounds of them."""
    draw = random.Random(at_once)
    ids = draw.sample(range(-90_000, 200_000), 150) + [2**60 + 1, 2**60 + 2]
    sources = [None, "", "a", "é", "Z", *["hot"] * 8]
    rows = [(i, draw.choice(sources), draw.choice(["en", None]), draw.choice([None, 3]), draw.choice([None, "", "a\nb", str(i)]), "x", None) for i in ids]
    copy = [r[:4] + ("changed",) + r[5:] if r[0] % 5 == 0 else r for r in rows if r[0] % 7] + [(10**6, "new", None, None, "t", None, None)]
    got = merkle.verify(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(copy, SCHEMA), at_once=at_once).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == manifest(rows, copy) and len(got) == len(rows)


def test_one_document_none_and_repeated_rows(spark):
    one = (7, "s", "en", 1, "t", None, None)
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    proof = merkle.verify(table([one])).first()
    assert proof.leaf == proof.subroot == proof.root == leaf(one) and proof.proof_sha256 == digest() and proof.verified
    assert merkle.verify(table([])).count() == 0
    assert merkle.verify(table([one, one])).collect() == [proof]
    other = one[:4] + ("u", None, None)
    both = merkle.verify(table([one, other, (None, "s", None, None, None, None, None)])).collect()
    assert {r.doc_id: r.leaf for r in both} == {7: digest(*sorted((leaf(one), leaf(other)))), None: leaf((None, "s", None, None, None))}
    assert all(r.verified for r in both)
