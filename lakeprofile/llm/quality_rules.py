"""Quality filtering by rules that vote, weighted by how accurate they prove to be.

Each rule looks at one trait of a text and votes for good quality, against
it, or abstains. Without any labels, expectation-maximisation estimates the
rules' accuracies from how they agree; a text is kept if the posterior
probability of good quality is high enough. Everything is built from Spark's
own column functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprofile.llm.tables import saved

BLANKS = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
STEPS = 20


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that the text holds twice or more.

    Runs are sorted by hash with their places, so equal ones are neighbours;
    a run adds the words that the one before it did not cover.
    """

    def covered(runs: Column) -> Column:
        def again(run: Column, i: Column) -> Column:
            return F.coalesce(F.get(runs, i - 1)["h"] == run["h"], F.lit(False)) | F.coalesce(F.get(runs, i + 1)["h"] == run["h"], F.lit(False))

        places = F.sort_array(F.transform(F.filter(runs, again), lambda run: run["i"]))
        return _bound(places, lambda at: F.aggregate(F.transform(at, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1), x + 3) - x)), F.lit(0), lambda n, x: n + x))

    def counted(w: Column) -> Column:
        hashes = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

        def by_hash(h: Column) -> Column:
            runs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
            return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_bound(runs, covered))

        return _bound(hashes, by_hash)

    return _bound(words, counted)


def text_traits(text: Column) -> dict[str, Column]:
    """Counts of a whole text; a null text counts as an empty one."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def without(marks: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, marks, ""))).cast("long")

    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, BLANKS, "")).cast("long"),
        "n_symbols": without(SYMBOLS),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_capitals": without(CAPITALS),
        "n_stops": without(".!?"),
        "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}]+", "")).cast("long"),
    }


def rule_votes() -> dict[str, Column]:
    """Every rule's vote on the traits: 1 for good quality, -1 against it, 0 if it abstains."""

    def vote(share: Column, good: float, bad: float) -> Column:
        return F.when(share <= good, 1).when(share >= bad, -1).otherwise(0)

    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "few_symbols": vote(F.col("n_symbols") / chars, 0.01, 0.04),
        "mostly_letters": vote(1 - F.col("n_letters") / chars, 0.08, 0.13),
        "few_capitals": vote(F.col("n_capitals") / chars, 0.12, 0.35),
        "sentence_ends": vote(F.col("n_stops") / words, 0.35, 0.7),
        "ordinary_words": F.when((chars / words).between(3, 9), 1).when((chars / words).between(2, 14), 0).otherwise(-1),
        "few_repeats": vote(F.col("n_repeat_words") / words, 0.1, 0.3),
        "few_repeated_lines": vote(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.1, 0.4),
        "long_enough": F.when(F.col("n_words") >= 50, 1).when(F.col("n_words") < 10, -1).otherwise(0),
    }


def fit_accuracies(votes: DataFrame, rules: list[str]) -> Column:
    """Posterior probability of good quality, by the rules' accuracies as estimated from the votes of all rows.

    Each rule has two: how often it votes for a good text, and how often
    against a bad one. Rows with the same votes are counted first; at most
    three to the power of the number of rules are left for the steps of
    expectation-maximisation. It starts from texts that no rule votes against
    being good.
    """
    patterns = saved(votes.groupBy(*rules).agg(F.count("*").alias("n")), "vote-patterns")
    p, before = F.when(F.least(*rules) < 0, 0.1).otherwise(0.9), None
    for _ in range(STEPS):
        sums = {"n": F.sum("n"), "good": F.sum(F.col("n") * p)}
        for r in rules:
            for name, side in (("for", F.col(r) > 0), ("against", F.col(r) < 0)):
                sums[f"{name}_{r}"] = F.sum(F.when(side, F.col("n")).otherwise(0))
                sums[f"{name}_good_{r}"] = F.sum(F.when(side, F.col("n") * p).otherwise(0.0))
        found = patterns.agg(*[x.alias(name) for name, x in sums.items()]).first()
        if not found.n:
            break
        odds = {}
        for r in rules:
            good = [found[f"for_good_{r}"], found[f"against_good_{r}"]]
            bad = [found[f"for_{r}"] - good[0], found[f"against_{r}"] - good[1]]
            # One text's worth of belief on each side keeps the estimates inside (0, 1).
            against_good, against_bad = ((max(x[1], 0) + y) / (max(sum(x), 0) + 1) for x, y in ((good, 0.1), (bad, 0.5)))
            against_bad = max(against_bad, against_good)  # a rule is never taken to be worse than chance
            odds[r] = (math.log((1 - against_good) / (1 - against_bad)), math.log(against_good / against_bad))
        share = (found.good + 0.8) / (found.n + 1)
        p = _posterior(share, odds)
        if before is not None and abs(found.good - before) <= 1e-4 * found.n:
            break
        before = found.good
    return p


def _posterior(share: float, odds: dict[str, tuple[float, float]]) -> Column:
    """Probability of good quality from the share of good texts and what each rule's vote for and against it tells."""
    told = [F.when(F.col(r) > 0, pro).when(F.col(r) < 0, contra).otherwise(0.0) for r, (pro, contra) in odds.items()]
    return 1 / (1 + F.exp(-sum(told, F.lit(math.log(share / (1 - share))))))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", at_least: float = 0.5) -> DataFrame:
    """Per row: id, the text's traits, every rule's vote, quality (the posterior) and good (quality of at least ``at_least``).

    Null and empty texts have traits of 0. Repeated rows are judged alike. An
    empty table gives no rows.
    """
    measured = docs.select(F.col(id_col), *[x.alias(name) for name, x in text_traits(F.col(text_col)).items()])
    votes = rule_votes()
    voted = saved(measured, "traits").select("*", *[x.alias(name) for name, x in votes.items()])
    return voted.withColumn("quality", fit_accuracies(voted, list(votes))).withColumn("good", F.col("quality") >= at_least)
