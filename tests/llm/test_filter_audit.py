"""The filter audit against plain Python, on rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from genrecast.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, failed string, n long"


def prose(seed: int, size: int, words: str) -> str:
    return " ".join(random.Random(seed).choices(words.split(), k=size))


LONG = "x" * 70 + "a", "x" * 70 + "b"
TEXTS = [
    None, "", " \n\t ", "one", prose(1, 60, "a b c d e"), prose(1, 60, "a b c d e"), " ".join(f"w{i}" for i in range(60)),
    " ".join(f"W{i}" for i in range(60)), " ".join(f"É{i} 漢字{i}" for i in range(40)), " ".join([*LONG, *LONG] * 15),
    "a # b", "\0 a\x0bb\x1cc", prose(2, 40_000, "an and are is it its in Äpfel # 🙂"), "Ab cd " * 50,
]


def counts(text: str) -> list[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))]


def test_one_pass_counts_what_regular_expressions_count():
    draw = random.Random(7)
    texts = [t or "" for t in TEXTS] + ["".join(draw.choices("aab \n#Bé漢🙂", k=draw.randint(0, 30))) for _ in range(500)]
    encoded = [text.encode() for text in texts]
    offsets = np.cumsum([0, *map(len, encoded)])
    found = filter_audit.measure(np.frombuffer(b"".join(encoded), np.uint8), offsets)
    for i, text in enumerate(texts):
        assert [int(found[name][i]) for name in filter_audit.COUNTS] == counts(text)


def failed(text: str, repeats: bool) -> str:
    words, distinct, capitals, chars, symbols = counts(text)
    tests = [words < 50, 100 * distinct < 65 * words, 100 * capitals > 5 * chars, symbols > 0, repeats]
    return "".join(letter for letter, test in zip("ABCDE", tests) if test)


def test_audit_equals_applying_the_filters_one_by_one(spark):
    draw, rows, seen = random.Random(1), [], set()
    for i in range(80):
        rows.append((i, draw.choice(TEXTS), draw.choice(["web", "", None]), "x", 1))
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 80, 2)] + [(None, 1, 1)]
    marks = {i: (good == 1, toxic == 1) for i, good, toxic in labels}
    documents = []
    for i, text, source, *_ in rows:
        documents.append((source or "", failed(text or "", (text or "") in seen), *marks.get(i, (False, False))))
        seen.add(text or "")
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = filter_audit.audit(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    expected, totals = {}, Counter()
    for part in ("web", ""):
        for order in permutations("ABCDE"):
            left = [d for d in documents if d[0] == part]
            everything = left
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in d[1] for d in everything) - len(gone),
                    sum(d[1] == letter for d in everything), sum(d[2] for d in gone), sum(d[3] for d in gone),
                ]
                totals[part, letter] += len(gone)
    assert len(found) == len(expected) == 1200
    for r in found:
        own = [r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["good_lost"], r["toxic_lost"]]
        assert own == expected[r["part"], r["filter_order"], r["step"]]
        assert r["shapley"] == totals[r["part"], r["filter_order"][r["step"] - 1]]


def test_rows_without_id_and_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(None, "same", "s", "x", 1), (None, "same", "s", "x", 1), (3, "same", "s", "x", 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    first = filter_audit.audit(frame, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["removed"], first["kept"]) == (2, 1)
    assert filter_audit.audit(frame.limit(0), labels).count() == 0
