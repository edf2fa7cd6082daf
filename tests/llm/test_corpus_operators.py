"""The corpus operators against brute force, round trips and held-out labels,
on small rows made up here: nulls, empty and long texts, repeats, no rows."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from genrecast.llm import bpe, decontamination, language, ngrams, quality, rules, simhash, token_files, toxicity, warc
from genrecast.llm.common import let
from genrecast.session import work_dir

SCHEMA = "doc_id long, text string, counts string, row string"
WORDS = "the of and river stone Äpfel night one two three four five six seven eight nine ten 漢字 don't".split()


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


#: Extra columns bear names that the operators use themselves.
ODD = [
    (1, None, "x", "x"), (2, "", None, None), (3, " \n\t ", "x", "x"), (4, "word", "x", None),
    (5, prose(1, 80), "x", "x"), (5, prose(1, 80), "x", "x"), (6, prose(1, 80), "x", "x"),
    (7, prose(2, 30_000), "x", "x"), (8, "a  b   c \n\n d  e\0f 🙂", "x", "x"),
    (9, "x y z " * 40, "x", "x"), (10, "line one\nline one\n\nline # one | <b>", "x", "x"),
]


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_bpe_equals_tiktoken_and_decodes(odd_rows, no_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    exact = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    letters, draw = "aabcdeinorst  \n\t éß's!.,#09漢あ🙂", random.Random(3)
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(500)]
    own = bpe.Tokenizer(ranks)
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == exact.encode_ordinary(text)
        assert "".join(own.decode(ids.tolist(), piece=2)) == text
    found = bpe.tokenize(odd_rows, path).collect()
    assert len(found) == len(ODD)
    texts = {i: text or "" for i, text, *_ in ODD}
    for row in found:
        ids = ",".join(map(str, exact.encode_ordinary(texts[row["doc_id"]])))
        assert row["ids_sha256"] == hashlib.sha256(ids.encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
    assert bpe.tokenize(no_rows, path).count() == 0


def test_bpe_states_share_what_they_have_in_common():
    own = bpe.MergeTransducer(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    draw = random.Random(4)
    for _ in range(3000):
        word = "".join(draw.choices("aabcdeinorst", k=8)).encode()
        assert own.encode(word) == own.merge(word)
    assert len({id(places) for places in own.places}) < len(own.places) / 4


def test_utf8_stream_survives_any_cut():
    content = "aé漢🙂".encode()
    stream = bpe.Utf8Stream()
    assert "".join(stream.feed(bytes((b,))) for b in content) + stream.close() == "aé漢🙂"
    assert stream.feed(b"\xf0\x9f") + stream.close() == "�"


def test_token_files_round_trip(spark, odd_rows, no_rows):
    arrays = [np.array(a, np.uint32) for a in ([], [5, 5, 70_000, 1], range(300), [2**31])]
    ids, sizes = token_files.unpack(token_files.pack(arrays[:3]))
    assert ids.tolist() == [i for a in arrays[:3] for i in a.tolist()] and sizes.tolist() == [0, 4, 300]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    exact, folder = Tokenizer.from_file(path), work_dir(spark, "test")
    rows = token_files.read_checksums(token_files.write_tokens(odd_rows, path, folder, 2), folder)
    rows = sorted(rows.collect(), key=lambda r: (r["id"], r["start"]))
    start = 0
    for row, (i, text, *_) in zip(rows, ODD, strict=True):
        ids = [*exact.encode(text or "", add_special_tokens=False).ids, 2]
        size = len(ids)
        assert (row["id"], row["start"], row["n_tokens"]) == (i, start, size)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += size
    assert token_files.read_checksums(token_files.write_tokens(no_rows, path, folder, 2), folder).count() == 0


def test_simhash_groups_equal_all_pairs(spark, odd_rows, no_rows):
    draw = np.random.default_rng(1)
    for _ in range(20):
        base = draw.integers(0, 2**62, 4)
        values = np.unique([int(b) ^ int(np.bitwise_or.reduce(1 << draw.integers(0, 62, 3))) for b in base for _ in range(40)]).astype(np.uint64)
        a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4)
        label = simhash.components(len(values), a, b)
        linked = dict(zip(*(x.tolist() for x in simhash.link_buckets(np.zeros_like(values), values, 4))))
        assert all(linked.get(int(v), int(v)) == int(values[label == k].min()) for v, k in zip(values, label))
    found = by_id(simhash.group_near_duplicates(odd_rows))
    assert [found[i]["component_id"] for i in (1, 2, 3, 5, 6)] == [1, 1, 1, 5, 5]
    assert found[4]["fingerprint"] == f"{xxhash.xxh64_intdigest(b'word', 42):016x}"
    assert simhash.group_near_duplicates(no_rows).count() == 0


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "The one  two Three\nfour one two three four five Äh".encode()
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
    assert simhash.fingerprint(text) == sum(1 << bit for bit, is_set in enumerate(bits) if is_set)


def test_links_between_buckets_equal_all_pairs(spark):
    """A chain of fingerprints four bits apart, a star and lone ones."""
    draw = random.Random(6)
    chain = [draw.getrandbits(64)]
    for _ in range(30):
        chain.append(chain[-1] ^ sum(1 << bit for bit in draw.sample(range(64), 4)))
    hub = draw.getrandbits(64)
    star = [hub ^ sum(1 << bit for bit in draw.sample(range(64), 3)) for _ in range(200)]
    values = np.unique(np.array([*chain, hub, *star, *(draw.getrandbits(64) for _ in range(50))], np.uint64))
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4)
    exact = simhash.components(len(values), a, b)
    signed = values.view(np.int64).tolist()
    rows = spark.createDataFrame([(v,) for v in signed], "a long").repartition(5)
    found = {r["a"]: r["b"] for r in simhash.connect(simhash.link_fingerprints(rows, 4)).collect()}
    groups = lambda label: {frozenset(v for v, own in zip(signed, label) if own == one) for one in set(label)}
    assert groups([found.get(v, v) for v in signed]) == groups(exact.tolist())


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(1, "http://a", "<p>é"), (2, None, "<p>é"), (3, "http://c\n", None), (4, "d", ""), (5, "e", "x" * 3_000_000)], "page_id long, url string, html string")
    folder = work_dir(spark, "test")
    places = warc.write_archives(pages, folder)
    found = {r["page_id"]: r for r in warc.read_archives(places, folder).collect()}
    assert [(i, found[i]["record_type"], found[i]["refers_to"]) for i in sorted(found)] == [
        (1, "revisit", 2), (2, "response", None), (3, "revisit", 4), (4, "response", None), (5, "response", None)]
    assert [found[i]["payload_bytes"] for i in sorted(found)] == [5, 5, 0, 0, 3_000_000]
    contents = {1: "<p>é", 2: "<p>é", 3: "", 4: "", 5: "x" * 3_000_000}
    assert {i: r["payload_digest"] for i, r in found.items()} == {
        i: base64.b32encode(hashlib.sha1(content.encode()).digest()).decode() for i, content in contents.items()}
    place = places.where("page_id = 2").first()
    headers, payload = warc.read_record(folder, place["file"], place["frame"], place["offset"])
    assert headers["X-Page-ID"] == "2" and payload.decode() == "<p>é"
    assert warc.read_archives(warc.write_archives(pages.limit(0), folder), folder).count() == 0


def test_decontamination_equals_brute_force(spark, odd_rows, no_rows):
    items = spark.createDataFrame([(1, prose(1, 80)[40:200]), (2, "LINE one"), (3, None), (4, "absent words"), (5, "x y z x y z x y z x y z")], "item_id long, text string")
    found = by_id(decontamination.find_passages(odd_rows, items))
    wanted = {i: [w for w in decontamination_words(text)] for i, text in items.collect()}
    for i, text, *_ in ODD:
        words, hits, shared = decontamination_words(text), set(), set()
        for item, own in wanted.items():
            size = min(10, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hits |= set(range(k, k + size))
                    shared.add(str(item))
        assert (found[i]["n_words"], set(found[i]["hits"]), found[i]["items"]) == (len(words), hits, sorted(shared))
    assert decontamination.find_passages(odd_rows, items).count() == len(ODD)
    assert decontamination.find_passages(no_rows, items).count() == 0
    assert decontamination.find_passages(odd_rows, items.limit(0)).where(F.size("hits") > 0).count() == 0


def decontamination_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return "".join(c if c > "\x7f" or c.isalnum() else " " for c in lower).replace(" ", "⁠").split() if lower else []


def test_rules_count_exactly(odd_rows, no_rows):
    found = by_id(rules.judge(odd_rows).select("doc_id", "counts.*", "kept"))
    for i, text, *_ in ODD:
        words = (text or "").encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(repeated))
        assert found[i]["word_chars"] == sum(len(word.decode()) for word in words)
    assert found[10]["n_dup_lines"] == 1 and found[10]["n_symbols"] == 4
    assert not found[1]["kept"] and not found[9]["kept"]
    assert rules.judge(no_rows).count() == 0


def test_each_rule_rejects_what_it_is_for(spark):
    lines = [f"{prose(seed, 12)} end" for seed in range(20)]
    texts = {
        "fine": "\n".join(lines),
        "word length": "\n".join(line.replace(" ", "") * 3 for line in lines) + " a" * 40,
        "symbols": "\n".join(lines).replace(" ", " # "),
        "repeated lines": "\n".join(lines[:3] * 7),
        "capitals": "\n".join(lines).upper(),
        "words without letters": "\n".join(lines) + "".join(f" {n}" for n in range(300)),
        "bullets": "\n".join(f"  - {line}" for line in lines),
        "cut lines": "\n".join(f"{line}... " for line in lines),
        "dominant word": "\n".join(f"{line} {'so ' * 9}" for line in lines),
    }
    rows = spark.createDataFrame(texts.items(), "name string, text string").withColumn("counts", rules.counts(F.col("text")))
    tests = [rule(F.col("text"), F.col("counts")).alias(name) for name, rule in rules.RULES.items()]
    rejected = {name: {test for test, found in zip(rules.RULES, found) if found} for name, *found in rows.select("name", *tests).collect()}
    assert not rejected.pop("fine") and rejected.keys() == rules.RULES.keys()
    assert all(name in found for name, found in rejected.items())
    assert rejected["bullets"] == {"bullets"} and rejected["cut lines"] == {"cut lines"}


def test_dominant_words_are_counted_exactly(spark):
    draw = random.Random(7)
    texts = [" ".join(["so"] * draw.randint(0, size // 2) + [f"w{draw.randrange(9)}" for _ in range(size)]) for size in range(120)]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, found in rows.select("text", rules.has_dominant_word(F.col("text"), 0.3)).collect():
        words = text.split()
        assert bool(found) == any(n > int(0.3 * len(words)) for n in Counter(words).values())


def test_rules_are_ordered_by_what_they_still_reject():
    rejected = {frozenset(): 50, frozenset("ab"): 30, frozenset("b"): 1, frozenset("c"): 10}
    # b rejects most, but next to nothing that a lets pass.
    assert rules.by_rejections_per_cost({"a": 1.0, "b": 2.0, "c": 4.0, "d": 1.0}, rejected) == ["a", "c", "b", "d"]


def test_ngram_base_scores(odd_rows, no_rows):
    found = by_id(ngrams.score_texts(odd_rows, F.col("doc_id") != 8))
    tokens = {i: [*(text or "").encode().lower().split(), b"\n"] for i, text, *_ in ODD}
    counts = Counter(t for i, *_ in ODD if i != 8 for t in tokens[i])
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, own in tokens.items():
        assert found[i]["n_tokens"] == len(own) and found[i]["n_known"] == sum(counts[t] > 0 for t in own)
        assert found[i]["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.1) / total) for t in own))
        assert -math.inf < found[i]["score"] < 0
    assert ngrams.score_texts(no_rows, F.lit(True)).count() == 0


def test_ngram_pairs_count_in_any_corpus(spark):
    """Two pairs that occur twice among 2.4 million other tokens are learnt."""
    filler = " ".join(f"w{i % 1000}" for i in range(300_000))
    rows = [(i, filler) for i in range(8)] + [(8, "rare pair"), (9, "rare pair"), (10, "pair rare")]
    found = by_id(ngrams.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") != 10))
    assert found[8]["base_score"] == pytest.approx(found[10]["base_score"])
    given = [(2 - 0.5) / 10, (2 - 0.5) / 2, (2 - 0.5) / 2]
    assert found[8]["score"] == pytest.approx(sum(map(math.log10, given)))
    assert found[10]["score"] < found[8]["score"] - 5


def test_long_toxic_texts_are_found(spark):
    """Random words with made-up insults, a fortieth of all words at any length."""
    draw = random.Random(5)

    def text(size, toxic):
        words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(4, 9))) for _ in range(size)]
        for at in range(0, size if toxic else 0, 40):
            words[at] = draw.choice(["zwabbgock", "kvuzzhead", "qoggwit"])
        return " ".join(words)

    rows = [(i, text(120, i % 2), i % 2) for i in range(300)]
    rows += [(i, text(size, i % 2), i % 2) for i, size in enumerate([120, 120, 8000, 8000], 1000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(documents.select("doc_id", "text"), documents.select("doc_id", "toxic"), "toxic", F.col("doc_id") < 1000)
    found = by_id(documents.where("doc_id >= 1000").select("doc_id", toxicity.toxicity_score("text", model).alias("score")))
    assert [found[i]["score"] >= 0.7 for i in range(1000, 1004)] == [False, True, False, True]


def test_elias_fano_access_and_successor():
    draw = np.random.default_rng(2)
    for size in (1, 7, 3000):
        values = np.sort(draw.integers(0, 10**6, size))
        packed = ngrams.EliasFano.build(values)
        wanted = draw.integers(0, 10**6, 100)
        assert (packed[np.arange(size)] == values).all()
        assert (packed.successor(wanted, np.zeros(100, int), np.full(100, size)) == np.searchsorted(values, wanted)).all()


def test_classifiers_on_held_out_rows(spark, sf001, odd_rows, no_rows):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality.score_documents(spark, sf001).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.93
    scored = toxicity.score_documents(spark, sf001).join(labels, "doc_id").where("toxic = 0")
    assert scored.agg(F.avg("predicted")).first()[0] < 0.03
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    named = language.identify_documents(spark, sf001).where("held_out").join(documents, "doc_id")
    assert named.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95
    none = spark.createDataFrame([], "doc_id long, good int")
    scores = [
        quality.quality_score("text", quality.train(no_rows, none, "good", F.lit(True))),
        toxicity.toxicity_score("text", toxicity.train(no_rows, none, "good", F.lit(True))),
    ]
    assert {tuple(r) for r in odd_rows.select(*scores).collect()} == {(0.5, 0.5)}
    unknown = language.identify("text", language.train(no_rows.withColumn("lang", F.lit("x")), F.lit(True)))
    assert {r[0]["lang"] for r in odd_rows.select(unknown).collect()} == {"und"}


def test_passages_of_items_without_id_are_hits(spark, odd_rows):
    items = spark.createDataFrame([(None, prose(1, 80))], "item_id long, text string")
    found = by_id(decontamination.find_passages(odd_rows, items))
    assert len(found[5]["hits"]) == found[5]["n_words"] and found[5]["items"] == [] and not found[4]["hits"]


def test_without_labels_all_documents_are_kept(spark, odd_rows, scratch):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.keep_good_quality(spark, odd_rows, scratch).count() == len(ODD)


def test_stages_tell_documents_apart_that_share_or_lack_an_id(spark, scratch):
    """Extra columns bear names that the stages use themselves."""
    a, b, c = (" ".join(f"{letter}{n}" for n in random.Random(letter).sample(range(900), 60)) for letter in "abc")
    given = [(1, a), (1, b), (None, a), (None, c), (None, c), (2, b), (3, c), (3, c), (4, None), (None, "")]
    docs = spark.createDataFrame([(*row, "x", "y", "z") for row in given], "doc_id long, text string, key string, doc string, found string")
    spark.createDataFrame([(7, b)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def left(stage, rows=docs):
        kept = stage(spark, rows, scratch)
        assert kept.columns == docs.columns
        return sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=repr)

    assert left(corpus_pipeline.keep_one_of_each_group) == sorted([(1, a), (1, b), (3, c), (4, None)], key=repr)
    assert left(corpus_pipeline.drop_benchmark_passages) == sorted((row for row in given if row[1] != b), key=repr)
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_benchmark_passages):
        assert left(stage, docs.limit(0)) == []


def test_stage_keeps_texts_of_a_clear_language(spark, scratch):
    """Two made-up languages."""
    draw = random.Random(5)
    words = {name: ["".join(draw.choices(letters, k=6)) for _ in range(300)] for name, letters in (("x", "abcdefgh"), ("y", "mnopqrst"))}
    rows = [(n, " ".join(draw.choices(words[name], k=80)), name, "f") for n in range(60) for name in "xy"]
    odd = [(None, None, None, "f"), (None, "12 ½ !", "x", "f"), (500, "", None, "f")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, found string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert sorted(map(tuple, kept.collect())) == sorted(rows)


def test_language_margin_holds_in_long_texts():
    """Two made-up languages with many words of random letters."""
    draw = random.Random(4)
    words = [["".join(draw.choices(letters, k=7)) for _ in range(9000)] for letters in ("abcdefgh", "mnopqrst")]
    model = language.LanguageModel({name: " ".join(own).encode() for name, own in zip("xy", words)})
    short, long = (model.classify(" ".join(draw.choices(words[0], k=size))) for size in (30_000, 2_000_000))
    assert short[0] == long[0] == "x" and long[2] > short[2] / 2


def test_pages_without_id_are_archived(spark):
    pages = spark.createDataFrame([(None, "a", "x"), (7, "b", "x"), (None, "c", "y"), (None, None, None)], "page_id long, url string, html string")
    folder = work_dir(spark, "test")
    found = warc.read_archives(warc.write_archives(pages, folder), folder).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"], r["record_type"], r["refers_to"] or 0) for r in found) == [
        (0, 0, "response", 0), (0, 1, "response", 0), (0, 1, "revisit", 7), (7, 1, "response", 0)]


def test_no_false_repeats_in_very_long_texts(spark):
    words = F.transform(F.sequence(F.lit(1), F.col("id").cast("int")), lambda i: i.cast("string"))
    assert spark.range(3_000_000, 3_000_001).select(let(words, rules.repeated_window_words)).first()[0] == 0
