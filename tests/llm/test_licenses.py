"""License scans against plain Python, on texts made up here."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from genrecast.llm import licenses

CASES = {
    None: [], "": [], "Nothing to see, mit Lizenz.": [],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "GNU General Public License": ["gpl"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GPLv3 or MIT-License": ["gpl-3.0", "mit"],
    "CC BY-NC-SA 4.0; cc by": ["cc-by", "cc-by-nc-sa-4.0"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": ["mit"],
    # The general name lies inside the notice, but its label always stays.
    "redistribute it and/or modify it under the terms of the GNU General Public License version 2": ["gpl", "gpl-2.0"],
    "Mozilla Public License and Mozilla Public License 2.0": ["mpl", "mpl-2.0"],
}


def test_labels_of_known_texts(spark):
    rows = spark.createDataFrame([(text, "x") for text in CASES], "text string, labels string")
    found = {r["text"]: r["found"]["labels"] for r in rows.select("text", licenses.scan("text").alias("found")).collect()}
    assert found == CASES


def test_every_rule_begins_with_a_plain_word():
    rules = licenses.signature_rules()
    assert len(rules) > 200 and len(set(rules)) == len(rules)
    for _, pattern, _, _ in rules:
        assert re.match(r"\w+( |\(|$)", pattern) and re.compile(pattern)


def test_detections_equal_trying_every_rule_at_every_word(spark):
    draw = random.Random(5)
    pool = "gnu general public license gpl version 2 3 0 apache mit cc by nc sa 4 lesser mozilla or v the Ä".split()
    texts = [" ".join(draw.choices(pool, k=draw.randint(1, 60))) for _ in range(40)] + ["mit license " * 3000]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["found"] for r in rows.select("doc_id", licenses.scan("text").alias("found")).collect()}
    rules = [(label, re.compile(pattern + r"(?= )"), level, stays) for label, pattern, level, stays in licenses.signature_rules()]
    for i, text in enumerate(texts):
        words = text.lower().split()
        hits = set()
        for start in range(len(words)):
            near = " ".join(words[start:start + licenses.REACH]) + " "
            for label, pattern, level, stays in rules:
                match = pattern.match(near)
                if match:
                    hits.add((start, start + match[0].count(" ") + 1, level, label, stays))
        assert {(d["start"], d["end"], d["priority"], d["label"], d["stays"]) for d in found[i]["detections"]} == hits
        if len(hits) < 1000:
            order = sorted(hits, key=lambda h: (h[0], -h[1], -h[2], h[3]))
            inside = [any(o[1] >= h[1] and o[2] >= h[2] for o in order[:at]) for at, h in enumerate(order)]
            assert found[i]["labels"] == sorted({h[3] for h, drop in zip(order, inside) if h[4] or not drop})
        assert found[i]["n_words"] == len(words)


def test_no_rows(spark):
    assert spark.createDataFrame([], "text string").select(F.inline(F.array(licenses.scan("text")))).count() == 0
