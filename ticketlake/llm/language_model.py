"""Score texts by a hidden Markov model over word classes, and by word frequencies.

A word's class follows from its spelling (first and last two bytes), so the number of classes is fixed while the
vocabulary grows with the corpus. The model emits a class from a latent state, then a word from its class:

    P(text) = P(classes of its words and of its end) x product of P(word | class)

Baum-Welch counts are summed over partitions by Spark. The training texts are dealt into parts by a hash; each round
takes one part and blends its counts into those of the rounds before (stepwise expectation-maximisation), so that the
fit reads every training text once. The forward recursion then gives the exact likelihood of each class sequence.

Word counts cover all training texts. The most frequent words, a bounded number, are looked up inside tasks; the
rest are joined by their hash. Null and empty texts consist of their end alone. Repeated rows score alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.chains import Chain, forward, lanes, marginals
from ticketlake.llm.tasks import map_texts, stored
from ticketlake.llm.words import NOT_SPACE, Texts, Words, hash_words, mix, slices, split_words

CLASSES = 2048
STATES = 6
PARTS = 8
#: Words looked up inside tasks, at most.
FREQUENT = 1 << 19
#: The end of a text as a word and as a class.
END_WORD, END_CLASS = np.uint64(0), CLASSES


def word_classes(words: Words) -> np.ndarray:
    """Class of each word, by its first and last two bytes."""
    last = words.data[words.ends - 1].astype(np.uint64)
    before = words.data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
    return (mix((last << np.uint64(16)) | (before << np.uint64(8)) | words.data[words.starts]) % np.uint64(CLASSES)).astype(np.int64)


def with_ends(values: np.ndarray, first: np.ndarray, end: int | np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Put `end` behind each text's values; also returns the new bounds."""
    return np.insert(values, first[1:], end), first + np.arange(len(first))


def count_words(docs: DataFrame) -> DataFrame:
    """Tokens of all texts: word (hash), class and n."""

    def work(_: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        words = split_words(texts.lowered(), NOT_SPACE)
        found, where, n = np.unique(hash_words(words), return_index=True, return_counts=True)
        kinds = word_classes(words)[where]
        return {"word": np.append(found, END_WORD).view(np.int64), "class": np.append(kinds, END_CLASS), "n": np.append(n, len(texts))}

    return map_texts(docs.select("text"), work, "word long, class long, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


def class_sequences(docs: DataFrame) -> DataFrame:
    """Class sequence of each text, as packed 16-bit integers, and the part of the training that it belongs to."""

    def work(batch: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        words = split_words(texts.lowered(), NOT_SPACE)
        symbols, first = with_ends(word_classes(words), words.first, END_CLASS)
        packed = symbols.astype("<u2")
        return {"part": batch.column("part"), "classes": [packed[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]}

    return map_texts(docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(PARTS)).cast("int").alias("part"), "text"), work, "part int, classes binary")


def expected_counts(sequences: DataFrame, chain: Chain) -> np.ndarray:
    """Expected first states, steps and emissions over all sequences, as one long row of numbers."""
    model = sequences.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES + STATES * STATES + (CLASSES + 1) * STATES)
        for batch in batches:
            column = batch.column("classes").cast(pa.large_binary())
            for begin in range(0, len(column), 1000):
                rows = [np.frombuffer(x.as_py(), dtype="<u2") for x in column.slice(begin, 1000)]
                symbols, first = np.concatenate(rows).astype(np.int64), np.concatenate([[0], np.cumsum([len(row) for row in rows])])
                state, steps, _ = marginals(model.value, symbols, lanes(first))
                emitted = np.stack([np.bincount(symbols, weights=state[:, k], minlength=CLASSES + 1) for k in range(STATES)], axis=1)
                total += np.concatenate([state[first[:-1]].sum(axis=0), steps.reshape(-1), emitted.reshape(-1)])
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "total"])

    summed = sequences.select("classes").mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    result = np.zeros(STATES + STATES * STATES + (CLASSES + 1) * STATES)
    result[summed["cell"].to_numpy()] = summed["total"].to_numpy()
    return result


def chain_of(counts: np.ndarray) -> Chain:
    """Probabilities from counts, with a little added to each."""
    start, step, emit = np.split(counts, [STATES, STATES + STATES * STATES])
    start, step, emit = start + 0.1, step.reshape(STATES, STATES) + 0.1, emit.reshape(-1, STATES) + 0.01
    return Chain(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def fit_chain(sequences: DataFrame, class_counts: np.ndarray) -> Chain:
    """Stepwise Baum-Welch over the parts, from class frequencies tilted differently for each state."""
    tilt = np.random.default_rng(0).gamma(1.0, 1.0, (CLASSES + 1, STATES)) + 0.2
    share = class_counts / max(class_counts.sum(), 1)
    counts = np.concatenate([np.ones(STATES) / STATES, (np.eye(STATES) * 0.8 + 0.2 / STATES).reshape(-1) / STATES, (share[:, None] * tilt / STATES).reshape(-1)])
    chain, tokens = chain_of(counts * 1e6), 0.0
    for part in range(PARTS):
        fresh = expected_counts(sequences.where(F.col("part") == part), chain)
        size = fresh[STATES + STATES * STATES:].sum()
        if size:
            rate = 1.0 if not tokens else (part + 1) ** -0.6
            counts, tokens = (1 - rate) * counts + rate * fresh / size, tokens + size
            chain = chain_of(counts * tokens)
    return chain


@dataclass
class WordModel:
    """Frequent words (sorted hashes) with their counts, word statistics per class, and the chain."""

    words: np.ndarray
    counts: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    chain: Chain


def fit_model(docs: DataFrame) -> tuple[WordModel, DataFrame]:
    """Learn from all rows of `docs`; also returns the counts of the words that are not in the model itself."""
    vocabulary = stored(count_words(docs), "vocabulary")
    classes = vocabulary.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    tokens, words = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    tokens[classes["class"].to_numpy()], words[classes["class"].to_numpy()] = classes["n"].to_numpy(), classes["words"].to_numpy()
    level = F.floor(F.log2("n") * 8)
    least, held = 0, 0
    for row in vocabulary.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("level")).collect():
        held += row.words
        if held > FREQUENT:
            break
        least = row.n
    frequent = vocabulary.where(F.col("n") >= (least or 1 << 62)).select("word", "n").toArrow()
    hashes = frequent["word"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    chain = fit_chain(stored(class_sequences(docs), "classes", "part"), tokens)
    rare = vocabulary.where(F.col("n") < (least or 1 << 62)).select("word", "n")
    return WordModel(hashes[order], frequent["n"].to_numpy()[order], tokens, words, chain), rare


def score_texts(docs: DataFrame, model: WordModel, rare: DataFrame) -> DataFrame:
    """Score every whole text: doc_id, n_tokens, n_known, word_score and score (both base-10 logarithms).

    `word_score` takes words as independent, each with its frequency in the training texts.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    made = [0]

    def work(batch: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        """One row per text (word null) and one per rare word of a text; `row` joins them."""
        held = known.value
        words = split_words(texts.lowered(), NOT_SPACE)
        symbols, first = with_ends(word_classes(words), words.first, END_CLASS)
        hashes, _ = with_ends(hash_words(words), words.first, END_WORD)
        owner, size = np.repeat(np.arange(len(texts)), np.diff(first)), len(texts)
        n = np.zeros(len(hashes))
        if len(held.words):
            at = np.minimum(np.searchsorted(held.words, hashes), len(held.words) - 1)
            n = np.where(held.words[at] == hashes, held.counts[at], 0)
        spread = np.log10(held.class_tokens + 0.5 * (held.class_words + 1))
        path = forward(held.chain, symbols, lanes(first)) / math.log(10)
        row = (TaskContext.get().partitionId() << 40) + made[0] + np.arange(size)
        made[0] += size
        others = np.flatnonzero(n == 0)
        order = others[np.lexsort((hashes[others], owner[others]))]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        begins = np.flatnonzero(new)
        times = np.diff(np.append(begins, len(order)))
        pad = lambda head, tail: np.concatenate([head, tail])
        none = np.zeros(len(begins))
        return {
            "row": pad(row, row[owner[order[begins]]]),
            "doc_id": pa.concat_arrays([batch.column("doc_id"), pa.nulls(len(begins), pa.int64())]),
            "word": pa.concat_arrays([pa.nulls(size, pa.int64()), pa.array(hashes[order[begins]].view(np.int64))]),
            "times": pad(np.diff(first), times),
            "n_known": pad(np.bincount(owner, weights=n > 0, minlength=size), none).astype(np.int64),
            "frequency": pad(np.bincount(owner, weights=np.where(n > 0, np.log10(n + 0.5), 0), minlength=size), none),
            "path": pad(path - np.bincount(owner, weights=spread[symbols], minlength=size), none),
        }

    schema = "row long, doc_id long, word long, times long, n_known long, frequency double, path double"
    rows = stored(map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work, schema), "word-scores")
    looked_up = rows.where("word is not null").select("row", "word", "times").join(rare, "word", "left")
    found = looked_up.groupBy(F.col("row").alias("found_row")).agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_frequency"),
    )
    total = math.log10(model.class_tokens.sum() + 0.5 * (model.class_words.sum() + 1))
    frequency = F.col("frequency") + F.coalesce("more_frequency", F.lit(0.0))
    return rows.where("word is null").join(found, F.col("row") == F.col("found_row"), "left").select(
        "doc_id", F.col("times").alias("n_tokens"), (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (frequency - F.col("times") * total).alias("word_score"), (frequency + F.col("path")).alias("score"),
    )


def score_language(docs: DataFrame, usable: Column | None = None) -> tuple[DataFrame, int]:
    """Learn from the rows for which `usable` holds and score all; also returns the number of training tokens."""
    model, rare = fit_model(docs if usable is None else docs.where(usable))
    return score_texts(docs, model, rare), int(model.class_tokens.sum())
