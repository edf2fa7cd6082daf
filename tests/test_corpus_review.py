"""Keywords, unfamiliar words, clashing artists and the choice of a network,
against plain Python over the same stems."""

from __future__ import annotations

from collections import Counter

import pytest
from genrecast.operators.features import bucket_of
from genrecast.plans import catalog, corpus_review
from genrecast.plans.corpus import usable_features
from genrecast.sources.models import load_model
from genrecast.vocabulary import GENRES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def songs(spark, tables) -> list[tuple[int, set[str]]]:
    return [(r["label"], set(r["stems"])) for r in usable_features(spark, tables, 8).select("label", "stems").collect()]


def test_keywords(spark, tables, songs):
    found = {(r["label"], r["stem"]): r for r in corpus_review.find_genre_keywords(spark, tables).collect()}
    n = Counter((label, stem) for label, stems in songs for stem in stems)
    total, having = Counter(label for label, _ in songs), Counter(stem for _, stems in songs for stem in stems)
    assert {key: r["n_songs"] for key, r in found.items()} == n
    for (label, stem), r in found.items():
        a, own, have, all_ = n[label, stem], total[label], having[stem], len(songs)
        assert r["share"] == pytest.approx(a / own)
        assert r["share_elsewhere"] == (pytest.approx((have - a) / (all_ - own)) if all_ > own else None)
        cells = own * (all_ - own) * have * (all_ - have)
        apart = a * (all_ - own - have + a) - (own - a) * (have - a)
        assert r["chi_squared"] == (pytest.approx(all_ * apart * apart / cells) if cells else None)


def test_tracks_beside_their_artists_songs(spark, tables):
    names = Counter()
    for r in spark.read.parquet(f"{tables}/songs.parquet").select("artist_name", "genre").collect():
        artist, genre = ((r[i] or "").strip("".join(map(chr, range(33)))).lower() for i in (0, 1))
        if artist and genre in GENRES:
            names[artist, GENRES.index(genre)] += 1
    artists = {r["track_id"]: (r["artist_name"] or "").strip("".join(map(chr, range(33)))).lower()
               for r in spark.read.parquet(f"{tables}/catalog_tracks.parquet").collect()}
    scores = {r["track_id"]: r for r in catalog.score_catalog_tracks(spark, tables).collect()}
    found = corpus_review.review_catalog_genres(spark, tables).collect()
    assert {r["track_id"] for r in found} == artists.keys() and len(found) == len(artists)
    for r in found:
        own = [names[artists[r["track_id"]], label] for label in range(len(GENRES))]
        best = GENRES[own.index(max(own))] if sum(own) else None
        top = scores[r["track_id"]]["top_class"]
        clash = None if best is None or top is None else best != top
        assert (r["n_songs"], r["artist_class"], r["top_class"], r["clash"]) == (sum(own), best, top, clash)
        assert r["artist_share"] == (max(own) / sum(own) if best else None)
