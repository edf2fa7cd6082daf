"""Quality rules as a short-circuit cascade, in DataFrame functions only.

Every text gets a few basic counts. Whatever else a rule needs, it works out
itself, so that only texts that get as far as this rule pay for it. The rules are
ordered by how many documents each rejects per unit of cost. A sample tells what
each costs and which documents it rejects.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.llm.common import let, split_words, table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def words_of(text: Column) -> Column:
    """The words between ASCII white space; none for null."""
    return split_words(text, SPACE)


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a 3-word window that the text has at least twice.

    Windows are sorted by their 64-bit hash and position, so equal ones lie side
    by side, and their positions tell how many words they cover.
    """
    one, three = F.lit(1).cast("long"), F.lit(3).cast("long")

    def hashed(ws: Column) -> Column:
        return F.sort_array(F.transform(
            F.sequence(one, F.size(ws).cast("long") - 2),
            lambda i: F.struct(
                F.xxhash64(F.get(ws, (i - 1).cast("int")), F.get(ws, i.cast("int")), F.get(ws, (i + 1).cast("int"))).alias("hash"),
                i.alias("at"),
            ),
        ))

    def repeated(windows: Column) -> Column:
        def same(x: Column, other: Column) -> Column:
            return F.coalesce(F.get(windows, other)["hash"] == x["hash"], F.lit(False))

        found = F.filter(windows, lambda x, i: same(x, i + 1) | same(x, i - 1))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(
            at, F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).cast("long").alias("last")),
            lambda sofar, x: F.struct((sofar["words"] + F.least(three, x - sofar["last"])).alias("words"), x.alias("last")),
            lambda sofar: sofar["words"],
        )

    def count(ws: Column) -> Column:
        return let(hashed(ws), lambda windows: covered(repeated(windows)))

    return F.when(F.size(words) > 3, count(words)).otherwise(F.lit(0).cast("long"))


def counts(text: Column) -> Column:
    """A struct of the counts that the rules use, from the whole text."""
    whole = F.coalesce(text, F.lit(""))

    def measure(words: Column) -> Column:
        lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        symbols = F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(F.array_join(words, ""))).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).alias("n_repeat_words"),
        )

    return let(words_of(text), measure)


#: A rule rejects a document for which it is true; it sees the text and its counts.
Rule = Callable[[Column, Column], Column]


def repeats_lines(text: Column, c: Column) -> Column:
    distinct = F.greatest(F.lit(1), F.size(F.array_distinct(F.split(text, "\n"))))
    return (c["n_dup_lines"] > 2) & (c["n_dup_lines"] > 0.4 * (c["n_dup_lines"] + distinct))


def has_lines(text: Column, pattern: str, share: float) -> Column:
    """Whether more than this share of the lines that hold a word match a pattern."""
    lines = F.regexp_count(text, F.lit(r"(?m)^[^\n]*?[^\x20\x09-\x0D]"))
    return F.regexp_count(text, F.lit(pattern)) > share * lines


def has_dominant_word(text: Column, share: float) -> Column:
    """Whether one word makes up more than this share of all. In sorted order,
    two equal words then lie that far apart."""

    def far_apart(words: Column) -> Column:
        last, gap = F.greatest(F.lit(0), F.size(words) - 1), F.floor(share * F.size(words)).cast("int")
        half = F.greatest(F.lit(1), F.floor(gap / 2).cast("int"))

        def equal(step: Column, distance: Column) -> Column:
            return F.exists(F.sequence(F.lit(0), last, step), lambda i: F.get(words, i) == F.get(words, i + distance))

        # Every half gap is looked at first, which rules out most texts.
        return ((gap < 2) | equal(half, half)) & equal(F.lit(1), gap)

    return let(F.sort_array(F.transform(words_of(text), lambda word: F.xxhash64(word))), far_apart)


def n_of(text: Column, letters: str) -> Column:
    """How many characters of a class, such as ``A-Z``, a text has."""
    return F.length(F.regexp_replace(text, f"[^{letters}]++", ""))


def has_cut_lines(text: Column, share: float) -> Column:
    """Whether more than this share of the lines end with an ellipsis."""
    some = text.contains("...") | text.contains("\u2026")
    return some & has_lines(text, r"(?m)(\.\.\.|\u2026)[\x20\t\r]*$", share)


RULES: dict[str, Rule] = {
    "word length": lambda text, c: ~c["word_chars"].between(2 * c["n_words"], 20 * c["n_words"]),
    "symbols": lambda text, c: c["n_symbols"] > 0.3 * c["n_words"],
    "repeated lines": repeats_lines,
    "capitals": lambda text, c: n_of(text, "A-Z") > n_of(text, "a-z"),
    # A match goes from a word's first letter to its end, so each word counts once.
    "words without letters": lambda text, c: F.regexp_count(text, F.lit(r"\p{L}[^\x20\x09-\x0D]*+")) < 0.7 * c["n_words"],
    "bullets": lambda text, c: has_lines(text, r"(?m)^[\x20\t]*+[-*\u2022]", 0.9),
    "cut lines": lambda text, c: has_cut_lines(text, 0.3),
    "dominant word": lambda text, c: has_dominant_word(text, 0.3),
}

def by_rejections_per_cost(costs: dict[str, float], rejected: dict[frozenset[str], int]) -> list[str]:
    """The rules' names, most rejections per cost first. ``rejected`` counts
    documents by the set of rules that reject them. A rule is judged by the
    documents that those before it let pass."""
    order, left = [], set(costs)
    while left:
        passed = {names: n for names, n in rejected.items() if names.isdisjoint(order)}
        value = {name: sum(n for names, n in passed.items() if name in names) / costs[name] for name in left}
        # Rules that reject nothing more come last, cheap ones first.
        order.append(min(left, key=lambda name: (-value[name], costs[name], name)))
        left.remove(order[-1])
    return order


def order_rules(rows: DataFrame, rules: dict[str, Rule], text: str, counts_: str) -> list[str]:
    """The order for a cascade, measured on the given sample. It changes how
    long the cascade takes, not its verdict."""
    rows = rows.persist()
    tests = {name: F.coalesce(rule(F.col(text), F.col(counts_)), F.lit(False)) for name, rule in rules.items()}
    sets = rows.groupBy(F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()])).alias("names")).count()
    rejected = {frozenset(row["names"]): row["count"] for row in sets.collect()}

    def seconds(test: Column) -> float:
        start = time.perf_counter()
        rows.agg(F.count_if(test)).first()
        return time.perf_counter() - start

    # What any job takes isn't the rule's own cost.
    idle = min(seconds(F.col(text).isNull()) for _ in range(3))
    costs = {name: max(1e-3, min(seconds(test) for _ in range(2)) - idle) for name, test in tests.items()}
    rows.unpersist()
    return by_rejections_per_cost(costs, rejected)


def passes(rules: list[Rule], text: Column, counts_: Column) -> Column:
    """Whether no rule rejects the text; later rules run only if earlier ones
    let it pass. A rule without an answer, as on an empty text, lets it pass."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule(text, counts_), False).otherwise(verdict)
    return verdict


def judge(documents: DataFrame, rules: dict[str, Rule] = RULES, text_col: str = "text", sample_rows: int = 1000) -> DataFrame:
    """Add the struct ``counts`` and ``kept`` to each row, in place of columns of
    those names.

    A text fails outright with fewer than 50 words, or if more than half of
    them lie in repeated 3-word windows; null has no words. Any other must
    pass the cascade. About ``sample_rows`` rows decide the rules' order.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    share = min(1.0, sample_rows / max(1, documents.count()))
    sample = documents.sample(share, seed=1).select(text.alias("text")).withColumn("counts", counts(F.col("text")))
    # Other texts never reach the cascade.
    order = order_rules(sample.where(~base_failed(F.col("counts"))), rules, "text", "counts")
    cascade = passes([rules[name] for name in order], text, F.col("counts"))
    measured = documents.withColumn("counts", counts(text))
    return measured.withColumn("kept", F.when(base_failed(F.col("counts")), False).otherwise(cascade))


def base_failed(c: Column) -> Column:
    return (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, one row per input row."""
    judged = judge(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "counts.*", base_failed(F.col("counts")).alias("base_failed"), "kept")
