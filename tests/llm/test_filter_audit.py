"""The filter audit against a plain count over all orders; the texts are made up for the test."""

import collections
import itertools
import re

from smogline.llm.filter_audit import audit_filters

LONG = " ".join(f"word{k}" for k in range(250))
ROWS = [
    (1, LONG, "a"), (2, LONG, "a"), (3, LONG, None), (3, LONG, None), (4, None, ""), (5, "", "a"), (6, "la " * 300, "b"), (7, "SHOUTING É " * 200, "b"),
    (8, LONG + " 5 $", "b"), (9, "😀A 100 %", "a"), (10, "\tA b \n", None), (None, LONG, "c"), (11, "x" * 200_000, "a"), (12, "La " * 300, "b"), (13, "La " * 300, "a"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 0), (6, 0, 1), (6, 1, 0), (9, None, None), (99, 1, 1), (None, 1, 1)]


def _failed(doc_id, text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": doc_id > first[text],
    }
    return "".join(name for name, failed in checks.items() if failed)


def test_audit_equals_a_plain_count(spark):
    documents = spark.createDataFrame([(i, t, s, "kept", 1) for i, t, s in ROWS], "doc_id long, text string, source string, failed string, n int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = [(-(2**63) if i is None else i, t or "", s or "") for i, t, s in ROWS]
    first = {}
    for i, t, _ in rows:
        first[t] = min(first.get(t, i), i)
    good, toxic = ({i for i, *marks in LABELS if i is not None and marks[k] == 1} for k in (0, 1))
    want, in_all = {}, collections.Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for doc_id, text, part in rows:
            failed, gone = _failed(doc_id, text, first), False
            for step, letter in enumerate(order, 1):
                counts = want.setdefault((part, order, step), [0] * 6)
                removed = letter in failed and not gone
                redundant = letter in failed and gone
                gone = gone or letter in failed
                found = (not gone, removed, redundant, failed == letter, removed and doc_id in good, removed and doc_id in toxic)
                want[part, order, step] = [a + b for a, b in zip(counts, found)]
                in_all[part, letter] += removed
    got = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in audit_filters(documents, labels).collect()}
    assert got == {k: [*v, in_all[k[0], k[1][k[2] - 1]]] for k, v in want.items()}


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
