"""The filter audit against a plain walk through every order."""

import re
from collections import Counter
from itertools import permutations

from tripflow.llm import audits

PROSE = " ".join(f"word{i}" for i in range(220))

#: Made up for the test: good, short, repetitive, loud and marked texts, copies and odd rows.
DOCS = [
    (1, PROSE, "a"), (2, PROSE, "a"), (3, PROSE, None), (3, PROSE, None), (4, None, "a"), (5, "", "a"), (6, "same " * 300, "b"),
    (7, PROSE.upper(), "b"), (8, PROSE + " 5 %", "a"), (9, "\n SHORT & sweet\t", "a"), (None, PROSE, "a"), (10, "a b É " * 100, ""),
]
LABELS = [(1, 1, 0), (2, 1, 1), (2, 0, 0), (3, None, 1), (7, 1, None), (None, 1, 1), (99, 1, 1)]


def _failed(doc, text, docs):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {k for k, bad in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in docs)}.items() if bad}


def test_every_order_and_step(spark):
    docs = spark.createDataFrame([(*d, 1) for d in DOCS], "doc_id long, text string, source string, n_words int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    want, shapley = Counter(), Counter()
    good, toxic = ({d for d, *v in LABELS if v[k] == 1} - {None} for k in (0, 1))
    for doc, text, source in DOCS:
        part, failed = source or "", _failed(doc, text, DOCS)
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, f in enumerate(order, 1):
                here = f in failed and not gone
                values = {"redundant": f in failed and gone, "removed": here, "unique_fails": failed == {f},
                          "good_lost": here and doc in good, "toxic_lost": here and doc in toxic}
                gone |= here
                for name, value in {**values, "kept": not gone}.items():
                    want[part, order, step, name] += value
                shapley[part, f] += here
    rows = audits.audit_filters(docs, labels).collect()
    assert len(rows) == 3 * 600
    for r in rows:
        for name in audits._COUNTS:
            assert r[name] == want[r.part, r.filter_order, r.step, name], (r, name)
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audits.audit_filters(docs, spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")).count() == 0
