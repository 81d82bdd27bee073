"""Judge document quality by weak supervision: rules vote or abstain, and their accuracies are estimated without labels.

Every rule looks at counts of one text and votes good (1), bad (-1) or nothing (0). Expectation-maximisation over the
distinct vote patterns, whose number the rules bound, estimates how often each rule is right and how common good
documents are (Dawid and Skene, 1979); an abstention counts as a third kind of vote. A document is kept if its posterior probability of being good is one half or
more, so one failed rule does not decide. All work on texts and votes is done by DataFrame expressions.

Null and empty texts have zero counts. Repeated rows are judged alike.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tasks import settle

SPACE = r"[ \t-\r]+"
#: Repeated text is looked for in windows of so many words.
REPEAT = 3
#: Where the estimates begin: the share of good documents, and rates of the votes -1, 0 and 1 on bad and good ones.
#: A bad document is thought to fail a few of the rules, not most of them.
FIRST_SHARE = 0.8
FIRST_ON_BAD, FIRST_ON_GOOD = [0.3, 0.2, 0.5], [0.005, 0.195, 0.8]
#: The beginning counts as so many rows, so that no rule becomes certain and good stays good.
PRIOR_ROWS = 20.0
ROUNDS = 25
CLOSE = 1e-4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Use a costly value several times in `body`, but compute it once per row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that stand at least twice in the text.

    The windows' hashes are sorted together with their places: each hash is rounded down to a multiple of the
    number of windows, and the place is added. Windows that look alike then are sorted once more by whole hashes.
    """
    def count(hashes: Column) -> Column:
        size = F.size(hashes)
        with_equal = lambda found, key: F.filter(found, lambda x, i: (key(x) == key(F.get(found, i - 1))) | (key(x) == key(F.get(found, i + 1))))

        def in_groups(packed: Column) -> Column:
            alike = with_equal(packed, lambda x: x - F.pmod(x, size))
            whole = F.sort_array(F.transform(alike, lambda x: F.struct(F.get(hashes, F.pmod(x, size).cast("int")).alias("hash"), F.pmod(x, size).alias("at"))))
            places = let(whole, lambda found: F.sort_array(F.transform(with_equal(found, lambda x: x["hash"]), lambda x: x["at"])))
            return let(places, lambda at: F.aggregate(
                F.transform(at, lambda x, i: F.least(F.lit(REPEAT), F.coalesce(F.get(at, i + 1) - x, F.lit(REPEAT)))), F.lit(0).cast("long"), lambda total, x: total + x
            ))

        packed = F.sort_array(F.transform(hashes, lambda h, i: F.shiftright(h, 1) - F.pmod(F.shiftright(h, 1), size) + i))
        return F.when(F.size(F.array_distinct(hashes)) == size, F.lit(0).cast("long")).otherwise(let(packed, in_groups))

    windows = lambda ids: F.slice(F.transform(ids, lambda _, i: F.xxhash64(F.get(ids, i), F.get(ids, i + 1), F.get(ids, i + 2))), 1, F.size(ids) - REPEAT + 1)
    return F.when(F.size(words) < REPEAT, F.lit(0).cast("long")).otherwise(
        let(F.transform(words, lambda word: F.xxhash64(word)), lambda ids: let(windows(ids), count))
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts of each whole text: doc_id, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")), lambda line: F.xxhash64(line))
    counts = let(F.array_remove(F.split(text, SPACE), ""), lambda words: F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words")))
    return docs.select(
        F.col("doc_id").cast("long"), counts.alias("words"), F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("long")).alias("n_dup_lines"),
    ).select("doc_id", "words.n_words", "word_chars", "n_symbols", "n_dup_lines", "words.n_repeat_words")


def vote(bad: Column, good: Column) -> Column:
    """-1 where `bad` holds, else 1 where `good` holds, else 0."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Votes of the rules on the counts of `text_counts`.

    Each fault is looked for in two ways: votes that agree with no other vote would be taken for noise.
    """
    n, word = F.col("n_words"), F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return {
        "length": vote(n < 30, n >= 100),
        "word_length": vote((word < 2) | (word > 16), word.between(3, 9)),
        "symbols": vote(F.col("n_symbols") * 10 > n, F.col("n_symbols") * 50 <= n),
        "symbol_chars": vote(F.col("n_symbols") * 30 > F.col("word_chars"), F.col("n_symbols") * 200 <= F.col("word_chars")),
        "lines": vote(F.col("n_dup_lines") * 20 > n, F.col("n_dup_lines") == 0),
        "repeats": vote(F.col("n_repeat_words") * 5 > n, F.col("n_repeat_words") * 5 <= n),
        "mostly_repeats": vote(F.col("n_repeat_words") * 3 > n, F.col("n_repeat_words") * 5 <= n),
    }


@dataclass
class VoteModel:
    """Share of good documents, and for each rule the rates of its votes -1, 0 and 1 on bad and on good documents."""

    share: float
    on_bad: dict[str, list[float]]
    on_good: dict[str, list[float]]

    def posterior(self) -> Column:
        """Probability that a row with these votes is good."""
        odds = F.lit(math.log(self.share / (1 - self.share)))
        for name, bad in self.on_bad.items():
            gain = [math.log(g / b) for g, b in zip(self.on_good[name], bad, strict=True)]
            odds = odds + F.when(F.col(name) == -1, gain[0]).when(F.col(name) == 0, gain[1]).otherwise(gain[2])
        return 1 / (1 + F.exp(-odds))


def fit_votes(votes: DataFrame, names: list[str]) -> VoteModel:
    """Estimate the model from all rows, by way of the number of rows of each vote pattern."""
    patterns = settle(votes.groupBy(*names).agg(F.count("*").alias("rows")).coalesce(1))
    model = VoteModel(FIRST_SHARE, dict.fromkeys(names, FIRST_ON_BAD), dict.fromkeys(names, FIRST_ON_GOOD))
    for _ in range(ROUNDS):
        weights = {"bad": F.col("rows") * (1 - F.col("good")), "good": F.col("rows") * F.col("good")}
        sums = patterns.withColumn("good", model.posterior()).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum(weights["good"]), F.lit(0.0)).alias("good"),
            *(F.coalesce(F.sum(F.when(F.col(name) == sign, weight)), F.lit(0.0)).alias(f"{name} {sign} {kind}") for name in names for sign in (-1, 0, 1) for kind, weight in weights.items()),
        ).first()

        def rates(name: str, kind: str, first: list[float]) -> list[float]:
            seen = [sums[f"{name} {sign} {kind}"] + PRIOR_ROWS * rate for sign, rate in zip((-1, 0, 1), first, strict=True)]
            return [rows / sum(seen) for rows in seen]

        last, model = model, VoteModel(
            (sums.good + PRIOR_ROWS * FIRST_SHARE) / (sums.rows + PRIOR_ROWS),
            {name: rates(name, "bad", FIRST_ON_BAD) for name in names}, {name: rates(name, "good", FIRST_ON_GOOD) for name in names},
        )
        if abs(model.share - last.share) < CLOSE:
            break
    return model


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, votes and `good`, the posterior probability of good quality, of every row."""
    votes = rules()
    judged = settle(text_counts(docs)).withColumns(votes)
    return judged.withColumn("good", fit_votes(judged, list(votes)).posterior())
