"""Stem-dependent jobs against a brute-force version written separately in
plain Python: regular expressions for the text steps, MurmurHash3 from its
published definition for the buckets, pandas for numbering and grouping."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import pytest

from genrecast.functions.porter2 import stem
from genrecast.plans import catalog, corpus
from genrecast.vocabulary import ENGLISH_STOP_WORDS

STOPS = set(ENGLISH_STOP_WORDS)


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(term: str, width: int) -> int:
    return murmur3_32(term.encode("utf-8")) % width


def kept_tokens(text: str | None) -> list[str] | None:
    if text is None:
        return None
    clean = re.sub(r"\s{2,}", " ", re.sub(r"[^\w\s]", "", text.strip(" "), flags=re.ASCII), flags=re.ASCII)
    low = clean.lower()
    if low == "":
        words = [""]
    else:
        words = re.split(r"[ \t\n\x0b\f\r]", low)
        while words and words[-1] == "":
            words.pop()
    return [w for w in words if w not in STOPS]


def test_murmur_matches_known_buckets():
    assert bucket("run", 5000) == 266 and bucket("", 5000) == 3372


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def test_featurize_matches_brute_force(spark, tables):
    songs = pd.read_parquet(f"{tables}/songs.parquet", columns=["song_id", "lyrics"])
    want = Counter()
    for sid, text in zip(songs["song_id"], songs["lyrics"]):
        kept = kept_tokens(text)
        if not kept:
            continue
        counts = Counter(bucket(stem(w), 5000) for w in kept)
        want[(int(sid), tuple(sorted((b, float(c)) for b, c in counts.items())))] += 1
    got = Counter(
        (r["song_id"], tuple(zip(r["indices"], r["values"]))) for r in corpus.featurize(spark, tables).collect()
    )
    assert got == want


def _numbered_lines(tables_dir: str) -> pd.DataFrame:
    lines = pd.read_parquet(f"{tables_dir}/lyric_lines.parquet", columns=["track_id", "line_no", "text", "delivered_at"])
    lines = lines.assign(has_text=lines["text"].notna(), text_key=lines["text"].fillna(""))
    lines = lines.sort_values(["track_id", "line_no", "delivered_at", "has_text", "text_key"], kind="mergesort")
    return lines.assign(row_number=range(1, len(lines) + 1))


def test_join_tokens_matches_brute_force(spark, tables):
    lines = _numbered_lines(tables)
    want = Counter()
    for t, ln, text in zip(lines["track_id"], lines["line_no"], lines["text"]):
        kept = kept_tokens(text)
        if kept:
            want[(int(t), int(ln), " ".join(stem(w) for w in kept))] += 1
    got = Counter((r["track_id"], r["line_no"], r["sentence"]) for r in catalog.join_tokens(spark, tables).collect())
    assert got == want


def test_group_passages_matches_brute_force(spark, tables):
    lines = _numbered_lines(tables)
    groups: dict[tuple[int, int], list[tuple[int, str]]] = {}
    for t, rn, text in zip(lines["track_id"], lines["row_number"], lines["text"]):
        kept = kept_tokens(text)
        if kept:
            key = (int(t), (int(rn) - 1) // 4 + 1)
            groups.setdefault(key, []).append((int(rn), " ".join(stem(w) for w in kept)))
    want = {k: " ".join(s for _, s in sorted(v)).split(" ") for k, v in groups.items()}
    got = {(r["track_id"], r["block"]): r["tokens"] for r in catalog.group_passages(spark, tables).collect()}
    assert got == want


def _songs_tokens(tables_dir: str):
    songs = pd.read_parquet(f"{tables_dir}/songs.parquet", columns=["song_id", "lyrics"])
    return [(int(s), kept_tokens(t), t) for s, t in zip(songs["song_id"], songs["lyrics"])]


def test_corpus_stem_queries_match_brute_force(spark, tables):
    rows = _songs_tokens(tables)
    want_stems = Counter((s, None if k is None else tuple(stem(w) for w in k)) for s, k, _ in rows)
    got_stems = Counter(
        (r["song_id"], None if r["stems"] is None else tuple(r["stems"]))
        for r in corpus.stem_tokens_job(spark, tables).collect()
    )
    assert got_stems == want_stems

    vocab = Counter(w for _, k, _ in rows if k for w in k)
    got_vocab = {r["token"]: (r["stem"], r["n_occurrences"]) for r in corpus.stem_vocabulary(spark, tables).collect()}
    assert got_vocab == {w: (stem(w), n) for w, n in vocab.items()}

    stem_counts = Counter(stem(w) for _, k, _ in rows if k for w in k)
    load: dict[int, list[int]] = {}
    for st, n in stem_counts.items():
        entry = load.setdefault(bucket(st, 5000), [0, 0])
        entry[0] += 1
        entry[1] += n
    got_load = {r["bucket"]: [r["n_stems"], r["n_occurrences"]] for r in corpus.hash_bucket_load(spark, tables).collect()}
    assert got_load == load

    want_pairs = Counter()
    for s, k, _ in rows:
        if k:
            for b, c in Counter(bucket(stem(w), 5000) for w in k).items():
                want_pairs[(s, b, c)] += 1
    got_pairs = Counter((r["song_id"], r["bucket"], r["count"]) for r in corpus.hash_term_counts(spark, tables).collect())
    assert got_pairs == want_pairs


def test_token_counts_match_brute_force(spark, tables):
    want = Counter()
    for s, kept, text in _songs_tokens(tables):
        if text is None:
            want[(s, None, None, None)] += 1
            continue
        clean = re.sub(r"\s{2,}", " ", re.sub(r"[^\w\s]", "", text.strip(" "), flags=re.ASCII), flags=re.ASCII).lower()
        words = [""] if clean == "" else re.split(r"[ \t\n\x0b\f\r]", clean)
        while clean != "" and words and words[-1] == "":
            words.pop()
        want[(s, len(words), len(kept), len({stem(w) for w in kept}))] += 1
    got = Counter(
        (r["song_id"], r["n_words"], r["n_kept"], r["n_distinct_stems"]) for r in corpus.token_counts(spark, tables).collect()
    )
    assert got == want


def _dense_forward(x, layers, weights):
    import numpy as np

    a, o = x, 0
    for k, (n_in, n_out) in enumerate(zip(layers[:-1], layers[1:])):
        w = weights[o : o + n_in * n_out].reshape(n_in, n_out)
        b = weights[o + n_in * n_out : o + n_in * n_out + n_out]
        o += n_in * n_out + n_out
        z = a @ w + b
        a = 1 / (1 + np.exp(-z)) if k < len(layers) - 2 else np.exp(z - z.max())
    return a / a.sum()


def test_catalog_scores_match_brute_force(spark, tables):
    import numpy as np

    models = pd.read_parquet(f"{tables}/mlp_models.parquet")
    m = models[models["name"] == "genre_mlp_small"].iloc[0]
    w = pd.read_parquet(f"{tables}/mlp_weights.parquet").query(f"model_id == {m['model_id']}").drop_duplicates("pos")
    weights = np.zeros(len(w))
    weights[w["pos"].to_numpy()] = w["weight"].to_numpy()
    layers = [int(v) for v in m["layers"]]

    lines = pd.read_parquet(f"{tables}/lyric_lines.parquet", columns=["track_id", "line_no", "text", "delivered_at"])
    lines = lines.assign(has_text=lines["text"].notna(), key=lines["text"].fillna(""))
    latest = lines.sort_values(["track_id", "line_no", "delivered_at", "has_text", "key"]).groupby(["track_id", "line_no"]).tail(1)
    texts = {}
    for t, group in latest.sort_values(["track_id", "line_no"]).groupby("track_id"):
        kept = [x for h, x in zip(group["has_text"], group["text"]) if h]
        texts[int(t)] = "\n".join(kept) if kept else None

    # Whitespace, Unicode space separators (category Z) and U+FEFF are not visible.
    visible = re.compile(r"[^ \t\n\x0b\f\r\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]")
    want = {}
    for t in pd.read_parquet(f"{tables}/catalog_tracks.parquet")["track_id"]:
        text = texts.get(int(t))
        kept = kept_tokens(text)
        if text is None:
            want[int(t)] = ("invalid", None)
        elif not visible.search(text):
            want[int(t)] = ("blank", None)
        elif not kept:
            want[int(t)] = ("no_tokens", None)
        else:
            x = np.zeros(layers[0])
            for word in kept:
                x[bucket(stem(word), layers[0])] += 1
            want[int(t)] = ("ok", _dense_forward(x, layers, weights))
    got = {r["track_id"]: (r["status"], r["probability"]) for r in catalog.score_catalog_tracks(spark, tables).collect()}
    assert set(got) == set(want)
    for t, (status, p) in want.items():
        assert got[t][0] == status
        if p is None:
            assert got[t][1] is None
        else:
            assert np.allclose(got[t][1], p, atol=1e-12)


def _strict_lyrics(body):
    import json

    def no_constants(name):
        raise ValueError(name)

    if body is None:
        return None
    try:
        value = json.loads(body, parse_constant=no_constants)
    except ValueError:
        return None
    if isinstance(value, dict) and isinstance(value.get("lyrics"), str):
        return value["lyrics"]
    return None
