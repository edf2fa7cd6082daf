"""English Snowball (Porter2) stemmer, classic rule set.

Written from M. F. Porter's published description of the English (Porter2)
algorithm: prelude (consonant ``y``), regions R1 and R2 with the
``gener``/``commun``/``arsen`` prefixes, steps 0 to 5, both exception lists
and the postlude. Each step finds the longest matching suffix and does not
fall back to a shorter one when that suffix's condition fails.

This is the per-word helper behind :func:`genrecast.functions.stemming.stem_tokens`;
Spark distributes the work and each distinct word is stemmed once per batch.
"""

from __future__ import annotations

VOWELS = frozenset("aeiouy")
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
LI_ENDINGS = frozenset("cdeghkmnrt")
REGION_PREFIXES = ("gener", "commun", "arsen")

# Whole words with a fixed stem, checked before anything else.
EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl",
    "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas", "cosmos": "cosmos",
    "bias": "bias", "andes": "andes",
}

# Words left as they are once step 1a has run.
AFTER_STEP_1A_INVARIANTS = frozenset(
    ("inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed")
)

STEP_2_SUFFIXES = (
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"),
    ("iveness", "ive"), ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"),
    ("entli", "ent"), ("ation", "ate"), ("alism", "al"), ("aliti", "al"), ("ousli", "ous"),
    ("iviti", "ive"), ("fulli", "ful"), ("enci", "ence"), ("anci", "ance"), ("abli", "able"),
    ("izer", "ize"), ("ator", "ate"), ("alli", "al"), ("bli", "ble"), ("ogi", "og"),
    ("li", ""),
)

STEP_3_SUFFIXES = (
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"), ("iciti", "ic"),
    ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
)

STEP_4_SUFFIXES = (
    "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti", "ous",
    "ive", "ize", "ion", "al", "er", "ic",
)


def _is_vowel(word: str, i: int) -> bool:
    return word[i] in VOWELS


def _regions(word: str) -> tuple[int, int]:
    n = len(word)

    def after_vowel_consonant(start: int) -> int:
        for i in range(start + 1, n):
            if not _is_vowel(word, i) and _is_vowel(word, i - 1):
                return i + 1
        return n

    r1 = None
    for prefix in REGION_PREFIXES:
        if word.startswith(prefix):
            r1 = len(prefix)
            break
    if r1 is None:
        r1 = after_vowel_consonant(0)
    r2 = after_vowel_consonant(r1) if r1 < n else n
    return r1, r2


def _ends_short_syllable(word: str) -> bool:
    """Whether ``word`` ends in a short syllable."""
    n = len(word)
    if n >= 3:
        return (
            not _is_vowel(word, n - 3)
            and _is_vowel(word, n - 2)
            and not _is_vowel(word, n - 1)
            and word[n - 1] not in "wxY"
        )
    return n == 2 and _is_vowel(word, 0) and not _is_vowel(word, 1)


def _longest_suffix(word: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if word.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _step_0(word: str) -> str:
    for s in ("'s'", "'s", "'"):
        if word.endswith(s):
            return word[: -len(s)]
    return word


def _step_1a(word: str) -> str:
    s = _longest_suffix(word, ("sses", "ied", "ies", "us", "ss", "s"))
    if s == "sses":
        return word[:-2]
    if s in ("ied", "ies"):
        stem = word[:-3]
        return stem + ("i" if len(stem) > 1 else "ie")
    if s == "s":
        stem = word[:-1]
        if any(ch in VOWELS for ch in stem[:-1]):
            return stem
    return word


def _step_1b(word: str, r1: int) -> str:
    s = _longest_suffix(word, ("eedly", "ingly", "edly", "eed", "ing", "ed"))
    if s is None:
        return word
    if s in ("eed", "eedly"):
        if len(word) - len(s) >= r1:
            return word[: -len(s)] + "ee"
        return word
    stem = word[: -len(s)]
    if not any(ch in VOWELS for ch in stem):
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if stem.endswith(DOUBLES):
        return stem[:-1]
    if len(stem) <= r1 and _ends_short_syllable(stem):
        return stem + "e"
    return stem


def _step_1c(word: str) -> str:
    if len(word) > 2 and word[-1] in "yY" and not _is_vowel(word, len(word) - 2):
        return word[:-1] + "i"
    return word


def _step_2(word: str, r1: int) -> str:
    s = _longest_suffix(word, [x for x, _ in STEP_2_SUFFIXES])
    if s is None or len(word) - len(s) < r1:
        return word
    stem = word[: -len(s)]
    if s == "ogi":
        return stem + "og" if stem.endswith("l") else word
    if s == "li":
        return stem if stem and stem[-1] in LI_ENDINGS else word
    return stem + dict(STEP_2_SUFFIXES)[s]


def _step_3(word: str, r1: int, r2: int) -> str:
    s = _longest_suffix(word, [x for x, _ in STEP_3_SUFFIXES])
    if s is None or len(word) - len(s) < r1:
        return word
    stem = word[: -len(s)]
    if s == "ative":
        return stem if len(stem) >= r2 else word
    return stem + dict(STEP_3_SUFFIXES)[s]


def _step_4(word: str, r2: int) -> str:
    s = _longest_suffix(word, STEP_4_SUFFIXES)
    if s is None or len(word) - len(s) < r2:
        return word
    stem = word[: -len(s)]
    if s == "ion":
        return stem if stem.endswith(("s", "t")) else word
    return stem


def _step_5(word: str, r1: int, r2: int) -> str:
    if word.endswith("e"):
        stem = word[:-1]
        pos = len(stem)
        if pos >= r2 or (pos >= r1 and not _ends_short_syllable(stem)):
            return stem
        return word
    if word.endswith("l"):
        pos = len(word) - 1
        if pos >= r2 and word[-2:-1] == "l":
            return word[:-1]
    return word


def stem(word: str) -> str:
    """Porter2 stem of one lower-case word."""
    if word in EXCEPTIONS:
        return EXCEPTIONS[word]
    if len(word) < 3:
        return word
    if word.startswith("'"):
        word = word[1:]
    chars = list(word)
    for i, ch in enumerate(chars):
        if ch == "y" and (i == 0 or chars[i - 1] in VOWELS):
            chars[i] = "Y"
    word = "".join(chars)
    r1, r2 = _regions(word)

    word = _step_0(word)
    word = _step_1a(word)
    if word in AFTER_STEP_1A_INVARIANTS:
        return word
    word = _step_1b(word, r1)
    word = _step_1c(word)
    word = _step_2(word, r1)
    word = _step_3(word, r1, r2)
    word = _step_4(word, r2)
    word = _step_5(word, r1, r2)
    return word.replace("Y", "y")
