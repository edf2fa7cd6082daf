"""Language identification by compression.

Each language has a zstandard dictionary of raw text. A text belongs to the
language whose dictionary lets it be stored in the fewest bytes; when two
languages come too close to each other, the verdict is marked unsure.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.llm.common import in_fold, table, texts

UNDETERMINED = "und"
LEVEL = 5
#: Longer texts are compressed in blocks, as a dictionary saves only so many bytes.
BLOCK_BYTES = 1 << 18
_LETTER = regex.compile(r"\p{L}")
_SPACED = bytes(32 if b < 128 and not chr(b).isalpha() else b for b in range(256))


def plain(text: str) -> bytes:
    """What is compressed: lower case, words parted by single spaces, without
    ASCII digits and punctuation."""
    return b" ".join(text.lower().encode().translate(_SPACED).split())


def train(
    documents: DataFrame,
    learn: Column,
    lang_col: str = "lang",
    text_col: str = "text",
    id_col: str = "doc_id",
    texts_per_language: int = 150,
    dictionary_bytes: int = 100_000,
) -> dict[str, bytes]:
    """A dictionary of raw text per language.

    It holds parts of about ``texts_per_language`` documents, chosen by a hash
    of the id, each giving an equal share of ``dictionary_bytes`` from its
    middle. Rows without language or text are skipped. Languages with more
    documents come first.
    """
    known = documents.where(learn & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col(lang_col) == lang, min(1.0, texts_per_language / size)).otherwise(share)
    unit = F.pmod(F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(1 << 30)) / float(1 << 30)
    each = max(1, 2 * dictionary_bytes // texts_per_language)
    middle = F.greatest(F.lit(1), F.floor((F.length(text_col) - each) / 2).cast("int"))
    rows = known.where(unit < share).select(lang_col, F.substring(F.col(text_col), middle, F.lit(each)).alias("part"))
    parts: dict[str, list[bytes]] = {lang: [] for lang in sizes}
    for lang, part in sorted(rows.collect()):
        parts[lang].append(plain(part))
    common_first = sorted(parts, key=lambda lang: (-sizes[lang], lang))
    return {lang: b" ".join(parts[lang])[-dictionary_bytes:] for lang in common_first if any(parts[lang])}


class LanguageModel:
    """Compressors made from the dictionaries, one per language. Of languages
    that store a text in equally few bytes, the first one wins."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.languages = list(dictionaries)
        self.compressors = []
        for lang in self.languages:
            own = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=own, write_content_size=False, write_dict_id=False)
            )

    def classify(self, text: str) -> tuple[str, float, float]:
        """(language, score, margin). The score is the winner's share when each
        language weighs 2 to the power of minus its excess in bytes per 16
        bytes of text; the margin is the runner-up's excess over the winner,
        as a share of the runner-up's size."""
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0, 0.0
        content = plain(text)
        blocks = [content[at : at + BLOCK_BYTES] for at in range(0, max(1, len(content)), BLOCK_BYTES)]
        sizes = [sum(len(c.compress(block)) for block in blocks) for c in self.compressors]
        least = min(sizes)
        unit = max(1.0, len(content) / 64)
        score = 1 / sum(2 ** ((least - s) / unit) for s in sizes)
        second = min((s for i, s in enumerate(sizes) if i != sizes.index(least)), default=2 * least)
        return self.languages[sizes.index(least)], score, 1 - least / second


def identify(text_col: str | Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct (lang, score, margin) for each whole text. The language is
    ``und``, with score and margin 0, if the text is null or has no letter."""

    @F.arrow_udf("lang string, score double, margin double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = LanguageModel(dictionaries)
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("margin", pa.float64())])
        for column in batches:
            found = [model.classify(text.decode()) for text in texts(column)]
            yield pa.array([dict(zip(("lang", "score", "margin"), f)) for f in found], kind)

    return classify(text_col)


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: (doc_id, held_out, lang_pred, score, sure).

    A quarter of the documents, marked held_out, are not learnt from. ``sure``
    is false where the two best languages are too close to call.
    """
    documents = table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    found = identify("text", train(documents, ~held_out))
    named = documents.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return named.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        is_sure("found").alias("sure"),
    )


def is_sure(found: str, least_margin: float = 0.002) -> Column:
    """Whether a verdict names a language by a sufficient margin."""
    return (F.col(f"{found}.lang") != UNDETERMINED) & (F.col(f"{found}.margin") >= least_margin)
