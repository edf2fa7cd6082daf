"""License scans with ordered signature rules, in DataFrame functions only.

Every signature begins with a rare word. Only where a text has such a word are the
rules that begin with it tried, on the few words that follow. Of overlapping
detections, those inside another one of at least their priority are dropped.
"""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.llm.common import let, part_of, table
from genrecast.llm.decontamination import words_of

#: Words of a text that a signature may span, its first one included.
REACH = 40

#: Phrases whose labels always stay, whatever surrounds them.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Signatures are regular expressions over lower-case words with one space between
# them; punctuation is gone, so that 2.0 reads "2 0". The first word is a plain word.

#: Sentences that stand only in a license's own text or notice.
NOTICES = """
0bsd: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the
afl-3.0: licensed under the academic free license version 3 0
apache-2.0: licensed under the apache license version 2 0 the license you may not use
artistic-1.0: artistic license preamble the intent of this document is to state the conditions
beerware: beer ware license
blueoak-1.0.0: blue oak model license version 1 0 0
bsd-2-clause: redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions
bsd-3-clause: neither the names? of .{1,80}? nor the names of (its|their) contributors may be used to endorse
bsd-4-clause: advertising materials mentioning features or use of this software must display
boost-1.0: boost software license version 1 0
cc0-1.0: cc0 1 0( universal)?
cc0-1.0: affirmer offers the work as is and makes no representations
eupl: licensed under the eupl
gpl: redistribute it and or modify it under the terms of the gnu general public license
agpl: redistribute it and or modify it under the terms of the gnu affero general public license
lgpl: redistribute it and or modify it under the terms of the gnu (lesser|library) general public license
hpnd: permission to use copy modify and distribute this software and its documentation for any purpose
isc: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
jpl-image: courtesy nasa jpl caltech
json: software shall be used for good not evil
libpng: png reference library is supplied as is
mit: permission is hereby granted free of charge to any person obtaining a copy
mit: permission notice shall be included in all copies or substantial portions
mpl-2.0: subject to the terms of the mozilla public license v 2 0
ms-pl: microsoft public license( ms pl)?
ms-rl: microsoft reciprocal license( ms rl)?
ncsa: university of illinois ncsa open source license
odbl: open database license
odc-by: open data commons attribution license
ofl-1.1: sil open font license( version 1 1)?
openssl: openssl toolkit http www openssl org
php-3.01: php license version 3 01
postgresql: postgresql license
psf-2.0: psf license agreement( for python)?
pddl-1.0: public domain dedication and license
public-domain: dedicated to the public domain
public-domain: released into the public domain
public-domain: public domain mark
ruby: ruby s license
unicode: unicode (inc )?license agreement
unlicense: unencumbered software released into the public domain
unlicense: unlicense org
vim: vim license
w3c: w3c software notice and license
wtfpl: do what the fuck you want to public license
x11: x11 license
zlib: altered source versions must be plainly marked as such
zpl: zope public license
"""

#: Names with a version, which is part of the label; {} stands for it.
VERSIONED = """
agpl 1.0 3.0: gnu affero general public license (as published by the free software foundation )?(either )?(version |v ?)?{}
agpl 3.0: agpl (version |v ?)?{}
agpl 3.0: agplv{}
afl 1.1 1.2 2.0 2.1 3.0: academic free license (version |v ?)?{}
apache 1.0 1.1 2.0: apache (software )?(license )?(version |v ?)?{}
apsl 1.0 1.1 1.2 2.0: apple public source license (version |v ?)?{}
artistic 1.0 2.0: artistic license (version |v ?)?{}
cddl 1.0 1.1: common development and distribution license (cddl )?(version |v ?)?{}
cddl 1.0 1.1: cddl (version |v ?)?{}
cecill 1.0 1.1 2.0 2.1: cecill (version |v ?)?{}
cpl 1.0: common public license (version |v ?)?{}
cc-by 1.0 2.0 2.5 3.0 4.0: cc by {}
cc-by 1.0 2.0 2.5 3.0 4.0: creative commons attribution {}
cc-by-sa 1.0 2.0 2.5 3.0 4.0: cc by sa {}
cc-by-sa 1.0 2.0 2.5 3.0 4.0: creative commons attribution share ?alike {}
cc-by-nd 1.0 2.0 2.5 3.0 4.0: cc by nd {}
cc-by-nd 1.0 2.0 2.5 3.0 4.0: creative commons attribution no ?deriv(ative)?s {}
cc-by-nc 1.0 2.0 2.5 3.0 4.0: cc by nc {}
cc-by-nc 1.0 2.0 2.5 3.0 4.0: creative commons attribution non ?commercial {}
cc-by-nc-sa 1.0 2.0 2.5 3.0 4.0: cc by nc sa {}
cc-by-nc-sa 1.0 2.0 2.5 3.0 4.0: creative commons attribution non ?commercial share ?alike {}
cc-by-nc-nd 1.0 2.0 2.5 3.0 4.0: cc by nc nd {}
cc-by-nc-nd 1.0 2.0 2.5 3.0 4.0: creative commons attribution non ?commercial no ?deriv(ative)?s {}
ecl 1.0 2.0: educational community license (version |v ?)?{}
epl 1.0 2.0: eclipse public license (version |v ?)?{}
epl 1.0 2.0: epl (version |v ?)?{}
eupl 1.0 1.1 1.2: european union public licen[cs]e (eupl )?(version |v ?)?{}
eupl 1.0 1.1 1.2: eupl (version |v ?)?{}
gfdl 1.1 1.2 1.3: gnu free documentation license (version |v ?)?{}
gpl 1.0 2.0 3.0: gnu general public license (gpl )?(as published by the free software foundation )?(either )?(version |v ?)?{}
gpl 1.0 2.0 3.0: gnu gpl (version |v ?)?{}
gpl 1.0 2.0 3.0: gpl (version |v ?)?{}
gpl 2.0 3.0: gplv{}
lgpl 2.0 2.1 3.0: gnu (lesser|library) general public license (lgpl )?(as published by the free software foundation )?(either )?(version |v ?)?{}
lgpl 2.0 2.1 3.0: gnu lgpl (version |v ?)?{}
lgpl 2.0 2.1 3.0: lgpl (version |v ?)?{}
lgpl 2.0 2.1 3.0: lgplv{}
lppl 1.0 1.1 1.2 1.3: latex project public license (version |v ?)?{}
mpl 1.0 1.1 2.0: mozilla public license (mpl )?(version |v ?)?{}
mpl 1.0 1.1 2.0: mpl (version |v ?)?{}
osl 1.0 2.0 2.1 3.0: open software license (version |v ?)?{}
qpl 1.0: q public license (version |v ?)?{}
sspl 1.0: server side public license (version |v ?)?{}
upl 1.0: universal permissive license (version |v ?)?{}
"""

#: Names without a version.
NAMES = """
agpl: gnu affero general public license
apache: apache 2 license
artistic: artistic license
bsd: bsd (style |type )?licen[cs]e
bsd-2-clause: bsd (2|two) clause
bsd-2-clause: simplified bsd license
bsd-3-clause: bsd (3|three) clause
bsd-3-clause: modified bsd license
bsd-4-clause: bsd (4|four) clause
cc-by-nc: cc by nc
cc-by-nc-nd: cc by nc nd
cc-by-nc-sa: cc by nc sa
cc-by-nd: cc by nd
cc-by-sa: cc by sa
cc: creative commons (public )?licen[cs]e
cc-by: creative commons attribution( licen[cs]e)?
cc0: cc0
epl: eclipse public license
gfdl: gnu free documentation license
gpl: gnu gpl
isc: isc license
lgpl: gnu (lesser|library) general public license
mit: mit x11
mpl: mozilla public license
wtfpl: wtfpl
zlib: zlib (libpng )?license
"""

#: Priority of a rule and how sure its detection makes a license.
NOTICE, VERSION, NAME = 2, 1, 0
CONFIDENCE = {NOTICE: 1.0, VERSION: 0.95, NAME: 0.8}


def _lines(rules: str) -> list[tuple[str, str]]:
    return [tuple(line.split(": ", 1)) for line in rules.strip().splitlines()]


def signature_rules() -> list[tuple[str, str, int, bool]]:
    """All rules as (label, pattern, priority, whether the label always stays)."""
    rules = [(label, phrase, NAME, True) for phrase, label in PHRASES.items()]
    rules += [(label, pattern, NOTICE, False) for label, pattern in _lines(NOTICES)]
    for names, pattern in _lines(VERSIONED):
        label, *versions = names.split()
        for version in versions:
            # Version 2.0 is also written as 2.
            words = version.replace(".0", "( 0)?").replace(".", " ")
            rules.append((f"{label}-{version}", pattern.replace("{}", words), VERSION, False))
    return rules + [(label, pattern, NAME, False) for label, pattern in _lines(NAMES)]


def rules_by_word() -> tuple[list[str], Column]:
    """The first words of all signatures, and a map from each to its rules."""
    rules = sorted(((re.match(r"\w+", rule[1])[0], *rule) for rule in signature_rules()), key=lambda rule: rule[0])
    parts, words = [], []
    for word, own in groupby(rules, key=lambda rule: rule[0]):
        words.append(word)
        parts += [F.lit(word), F.array(*[
            F.struct(F.lit(label).alias("label"), F.lit(f"^{pattern}(?= )").alias("pattern"),
                     F.lit(priority).alias("priority"), F.lit(stays).alias("stays"))
            for _, label, pattern, priority, stays in own
        ])]
    return words, F.create_map(*parts)


def detections(words: Column) -> Column:
    """Every match of a rule, in order: (start, shorter, below, end, label, priority,
    stays), from word ``start`` up to, not including, word ``end``."""
    known, rules = rules_by_word()

    def at(start: Column) -> Column:
        def matches(near: Column) -> Column:
            def match(rule: Column) -> Column:
                text = F.call_function("regexp_extract", near, rule["pattern"], F.lit(0))
                size = F.when(text == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1)
                # Fields stand in the order in which detections are sorted.
                return F.struct(
                    start.alias("start"), (-size).alias("shorter"), (-rule["priority"]).alias("below"),
                    (start + size).alias("end"), rule["label"].alias("label"), rule["priority"].alias("priority"), rule["stays"].alias("stays"),
                )

            return F.filter(F.transform(F.element_at(rules, F.get(words, start)), match), lambda found: found["end"] > start)

        return let(F.concat(F.array_join(part_of(words, start, F.lit(REACH)), " "), F.lit(" ")), matches)

    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).isin(*known))
    some = F.arrays_overlap(words, F.array(*map(F.lit, known)))
    return F.array_sort(F.flatten(F.transform(F.when(some, places).otherwise(F.array().cast("array<int>")), at)))


def surviving_labels(found: Column) -> Column:
    """The labels of detections that don't lie inside another of at least their
    priority; of rules that match the same words, the first one counts. A containing detection always comes earlier in the order, so the
    furthest end so far, by priority, tells whether there is one."""
    levels = sorted(CONFIDENCE)

    def step(sofar: Column, x: Column) -> Column:
        reach = F.element_at(sofar["reach"], x["priority"] + 1)
        return F.struct(
            F.array(*[F.greatest(sofar["reach"][level], F.when(x["priority"] >= level, x["end"]).otherwise(0)) for level in levels]).alias("reach"),
            F.when((x["end"] > reach) | x["stays"], F.array_union(sofar["labels"], F.array(x["label"]))).otherwise(sofar["labels"]).alias("labels"),
        )

    start = F.struct(F.array(*[F.lit(0) for _ in levels]).alias("reach"), F.array().cast("array<string>").alias("labels"))
    return F.array_sort(F.aggregate(found, start, step, lambda sofar: sofar["labels"]))


def scan(text: Column | str) -> Column:
    """The licenses that a text names or quotes: a struct of n_words,
    detections, labels (distinct and sorted) and score.

    ``score`` is how sure the strongest detection is, 0 without any. A null text
    has no words. Words are runs of letters, digits and non-ASCII characters.
    """
    text = F.col(text) if isinstance(text, str) else text

    def result(words: Column) -> Column:
        def of(found: Column) -> Column:
            sure = F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair])
            strongest = F.array_max(F.transform(found, lambda x: x["priority"]))
            return F.struct(
                F.size(words).cast("long").alias("n_words"), found.alias("detections"), surviving_labels(found).alias("labels"),
                F.coalesce(F.try_element_at(sure, strongest), F.lit(0.0)).alias("score"),
            )

        return let(detections(words), of)

    return let(words_of(text), result)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses of every document, one row per input row: (doc_id, n_words,
    n_base, first_word, last_word, base_labels, labels, score). The columns
    after n_words tell where the phrases of :data:`PHRASES` stand."""
    found = table(spark, tables_dir, "documents").select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
    base = F.filter("detections", lambda x: x["stays"])
    starts = F.transform(base, lambda x: x["start"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(base, lambda x: x["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score",
    )
