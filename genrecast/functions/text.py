"""Column-level text functions: labels, years, cleaning, tokens and stop words.

Every function here returns a native Spark ``Column`` so that the work stays
inside whole-stage code generation; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from genrecast.vocabulary import ENGLISH_STOP_WORDS, GENRES

# ASCII whitespace as Java's non-Unicode ``\s`` sees it: space, tab, LF, VT, FF, CR.
ASCII_SPACE_CLASS = r"[ \t\n\x0B\f\r]"

# A year: optional spaces, signed digits, optional fraction, optional spaces.
YEAR_PATTERN = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*\z"

# Characters that do not make text visible: ASCII whitespace, Unicode
# separators (category Z) and the byte-order mark.
VISIBLE_CHAR_PATTERN = r"[^ \t\n\x0B\f\r\p{Z}\x{FEFF}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_year(c: Column | str) -> Column:
    """Exported release year text to ``int``; anything malformed becomes null.

    ``'1999.7'`` truncates to 1999, ``'1999-05-11'`` and ``'unknown'`` give
    null, values beyond 32 bits give null. Never fails under ANSI mode.
    """
    digits = F.regexp_extract(_col(c), YEAR_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int")).cast("int")


def encode_labels(c: Column | str, labels: list[str] | tuple[str, ...] = GENRES) -> Column:
    """Fixed-vocabulary label index of a raw genre string, or -1.

    Characters U+0000 to U+0020 are stripped from both ends, then the value
    is lower-cased and looked up; inner spacing is significant.
    """
    key = F.lower(F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", ""))
    mapping = F.create_map(*[x for i, name in enumerate(labels) for x in (F.lit(name), F.lit(i))])
    return F.coalesce(F.try_element_at(mapping, key), F.lit(-1)).cast("int")


def label_name(index: Column | str, labels: list[str] | tuple[str, ...] = GENRES) -> Column:
    """Vocabulary name of a class index (null when out of range or -1)."""
    names = F.array(*[F.lit(x) for x in labels])
    idx = _col(index).cast("int")
    return F.when((idx >= 0) & (idx < len(labels)), F.try_element_at(names, idx + 1))


def has_visible_text(c: Column | str) -> Column:
    """True when the text holds a character that is not whitespace, a Unicode
    separator or U+FEFF. Null text gives false."""
    return F.coalesce(_col(c).rlike(VISIBLE_CHAR_PATTERN), F.lit(False))


def clean_text(c: Column | str) -> Column:
    """Trim spaces, delete everything but ASCII word characters and
    whitespace, then squeeze whitespace runs of two or more into one space.

    Case is kept; a lone tab or newline survives.
    """
    trimmed = F.trim(_col(c))
    kept = F.regexp_replace(trimmed, r"[^A-Za-z0-9_ \t\n\x0B\f\r]", "")
    return F.regexp_replace(kept, ASCII_SPACE_CLASS + "{2,}", " ")


# Stands in for the token list of whitespace-only text while splitting.
# Cleaning deletes control characters, so it never collides with a token.
_NO_TOKENS = "\u0001"


def _split_words(c: Column | str) -> Column:
    """Lower-case, then split at each ASCII whitespace character with Java's
    rule for trailing empty pieces; whitespace-only text yields the marker.

    The input is referenced once, so the cleaning chain below it is
    evaluated once even where Spark interprets instead of generating code.
    """
    low = F.lower(_col(c))
    marked = F.regexp_replace(low, "^" + ASCII_SPACE_CLASS + r"+\z", _NO_TOKENS)
    stripped = F.regexp_replace(marked, ASCII_SPACE_CLASS + r"+\z", "")
    return F.split(stripped, ASCII_SPACE_CLASS)


def tokenize(c: Column | str) -> Column:
    """Lower-case cleaned text and split it at every ASCII whitespace character.

    Empty pieces are kept except at the end: ``""`` gives ``[""]``, ``" "``
    gives ``[]`` and ``" love "`` gives ``["", "love"]``.
    """
    return F.array_remove(_split_words(c), _NO_TOKENS)


def remove_stop_words(c: Column | str, stop_words: list[str] | tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words, comparing case-insensitively; order and repeats stay.

    The empty token is not a stop word. Null gives null. The membership test
    is a hashed set lookup, not a scan of the list.
    """
    stops = sorted({w.lower() for w in stop_words})
    return F.filter(_col(c), lambda w: ~F.lower(w).isin(*stops))


def filtered_tokens(c: Column | str, stop_words: list[str] | tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """Raw text to the kept token list: clean, tokenize, remove stop words,
    as one pass over the text."""
    stops = sorted({w.lower() for w in stop_words} | {_NO_TOKENS})
    return F.filter(_split_words(clean_text(c)), lambda w: ~w.isin(*stops))
