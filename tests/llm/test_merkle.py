"""Merkle versions against a tree built in one piece; the rows are made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from smogline.llm.merkle import leaf_digest, merkle_versions

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place int, size int"


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """The root, and per leaf what stands to the left and right of its ancestors."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            start = place & ~1
            path.append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + 2])))
        nodes = [_digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
        places = [p // 2 for p in places]
    return nodes[0], paths


def _rows():
    rows = [(k, f"s{k % 3}", lang, k, f"text é {k}") for lang, ids in {"en": range(37), "é": range(100, 108), "z": [200]}.items() for k in ids]
    return rows + [(300, None, None, None, None), (301, "", "", 0, ""), (5, "s2", "en", 5, "text é 5"), (5, "s2", "en", 5, "x" * 50_000), (None, "s", "en", 1, "no id")]


@pytest.mark.parametrize("levels", [2, 12])
def test_versions_equal_a_tree_built_in_one_piece(spark, levels):
    documents = spark.createDataFrame([(*r, "t", 1, 2) for r in _rows()], SCHEMA)
    count = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = merkle_versions(documents, leaf_digest(n_chars=count), levels)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "path", "changed_root"]

    trees = {}
    for row in _rows():
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    for rows in trees.values():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
    grown = {name: _tree([_leaf(r) for r in rows]) for name, rows in trees.items()}
    root, upper = _tree([grown[name][0] for name in names])
    want = []
    for name, rest in zip(names, upper):
        for row, path in zip(trees[name], grown[name][1]):
            changed = row[0] is not None and row[0] % 3 == 0 and row[3] is not None
            node = _leaf((*row[:3], row[3] + 1, row[4]) if changed else row)
            for left, right in path + rest:
                node = _digest(left, node, right)
            assert (node != root) == changed
            want.append((row[0], _leaf(row), grown[name][0], root, path + rest, node))
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [(p.left or "", p.right or "") for p in r.path], r.changed_root) for r in got.collect()]
    assert sorted(map(str, found)) == sorted(map(str, want))


def test_single_row_and_empty_table(spark):
    documents = spark.createDataFrame([(1, "s", "en", 1, "t", "t", 1, 2)], SCHEMA)
    row = merkle_versions(documents, leaf_digest()).first()
    assert row.leaf == row.subroot == row.root == row.changed_root and row.path == []
    assert merkle_versions(documents.limit(0), leaf_digest()).count() == 0
