"""Merkle proofs compared with a tree that plain Python builds."""

import hashlib
import zlib

import pytest

from martforge.llm.merkle import dataset_proofs
from martforge.llm.queries import dataset_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, size int, node string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The last node over ``nodes``, and for each of them its siblings as (before, after) per level."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 16
            steps[i].append((nodes[first:place], nodes[place + 1:first + 16]))
        nodes, at = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], [place // 16 for place in at]
    return nodes[0], steps


def manifest(rows):
    sources = sorted({row[3] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((row for row in rows if row[3] == source), key=lambda row: row[0])
        trees[source] = own, *climb([leaf(row, row[1]) for row in own])
    root, source_steps = climb([trees[source][1] for source in sources])
    for source, above in zip(sources, source_steps):
        own, subroot, steps = trees[source]
        for row, below in zip(own, steps):
            path = below + above
            lower = row[1] and row[1].translate({c: c + 32 for c in range(65, 91)})
            node = leaf(row, lower if zlib.crc32(str(row[0]).encode()) % 5 == 0 else row[1])
            for before, after in path:
                node = sha(*before, node, *after)
            proof = sha(*[d for before, after in path for d in before + after])
            yield row[0], leaf(row, row[1]), subroot, root, proof, node, node == root


@pytest.mark.parametrize("sizes", [[1], [17, 1], [300, 1, 16, 33, 2] + [1] * 20])
def test_manifest_equals_a_tree_built_in_plain_python(spark, table, sizes):
    names = [None, "", "web", "ä", "Z", "a"] + [f"site{i}" for i in range(20)]
    rows = [(1000 * s - i * 7, [None, "", "Abc Ünï", "lower", "Long Text " * 3000][i % 5], [None, "en"][i % 2],
             names[s], [None, i][i % 2], "x", i, "y") for s, size in enumerate(sizes) for i in range(size)]
    got = dataset_manifest(spark, table(documents=(rows, SCHEMA))).collect()
    assert sorted(map(tuple, got)) == sorted(manifest(rows))
    if len(rows) > 100:
        assert {row.verified for row in got} == {True, False}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, "a", "en", "s", 1, None, None, None)] * 20 + [(None, "b", "en", "s", 1, None, None, None)]
    got = dataset_proofs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 21 and len({row.root for row in got}) == 1 and len({row.leaf for row in got}) == 2
    assert dataset_proofs(spark.createDataFrame([], SCHEMA)).collect() == []
