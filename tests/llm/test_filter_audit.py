"""Filter orders against a step-by-step run of every order, on documents made up for these tests."""

import re
from itertools import permutations

import numpy as np

from vitalflow.llm.filter_audit import audit_filters

RNG = np.random.default_rng(3)


def made_up_documents():
    texts = [None, "", " \t\n ", "one", "UPPER CASE", "a|b"]
    for i in range(120):
        words = RNG.choice([f"w{j}" for j in range(RNG.choice([20, 2000]))], RNG.choice([50, 99, 100, 101, 300]))
        text = RNG.choice([" ", "\n", "\x0b ", "  "]).join(words)
        texts.append(text + RNG.choice(["", " $", " " + "A" * 60, " 100%"]))
    texts += [texts[i] for i in RNG.integers(0, 60, 80)]
    ids = [*RNG.permutation(len(texts)).tolist()]
    rows = [(i, t, RNG.choice(["en", "de", "", None]), "clash", 1) for i, t in zip(ids, texts)]
    return [*rows, rows[9], rows[9], (None, texts[9], "en", None, None), (ids[12], "another text", "de", None, None)]


def brute_force(rows, labels):
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    docs = []
    for i, text, part, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and any(o is not None and o < i and (t or "") == text for o, t, *_ in rows),
        }
        docs.append((part or "", {k for k, v in fails.items() if v}, i in good, i in toxic))
    want, share = {}, {}
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[1]]
                redundant = sum(f in d[1] for d in gone)
                left, gone = [d for d in left if f not in d[1]], gone + removed
                unique = sum(d[0] == part and d[1] == {f} for d in docs)
                share[part, f] = share.get((part, f), 0) + len(removed)
                want[part, "".join(order), step] = [
                    len(left), len(removed), redundant, unique, sum(d[2] for d in removed), sum(d[3] for d in removed)
                ]
    return {(p, o, s): (*v, share[p, o[s - 1]]) for (p, o, s), v in want.items()}


def test_every_order_matches_a_run_of_it(spark):
    rows = made_up_documents()
    labels = [(i, int(q), int(t)) for i, q, t in zip(range(0, 200, 2), RNG.integers(0, 2, 100), RNG.integers(0, 2, 100))]
    labels += [(0, None, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, first string, good int")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in audit_filters(docs, known).collect()}
    assert got == brute_force(rows, labels)
    assert len(got) == 600 * 3
    assert audit_filters(docs.limit(0), known).collect() == []
