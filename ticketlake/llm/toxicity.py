"""Tag toxic words with a linear-chain conditional random field and score documents by its marginals.

Labels mark whole documents, so the words to learn from are labelled first. A word is a toxic term if it stands in
toxic documents far more often than chance allows, in several documents and several surroundings, so that copies of
one text do not count twice. In toxic documents such words are labelled toxic; all other words are labelled clean.
A chain of two states, with weights for terms and for steps between states, is fitted to these labels. A document's
score is the highest marginal probability of the toxic state; words above one half are reported as offending spans.

The fit uses a sample of about `SAMPLE_ROWS` labelled documents. Null and empty texts get the score of a text with
no toxic term. With no toxic labels at all, no term is known and every score is low. Repeated rows score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.chains import Chain, lanes, marginals
from ticketlake.llm.tasks import map_texts
from ticketlake.llm.words import LETTERS, Texts, hash_windows, hash_words, split_words

SAMPLE_ROWS = 4000
#: A term needs so many documents and surroundings, and so much evidence (likelihood ratio, natural logarithm).
LEAST_PLACES = 4
LEAST_EVIDENCE = 8.0
LEAST_SHARE = 0.7
#: The fit ends when no weight moves by more than `CLOSE`, or after `ROUNDS`.
ROUNDS = 20
CLOSE = 0.02
PENALTY = 0.1


@dataclass
class ToxicTagger:
    """Hashes of the toxic terms, sorted, and the chain; symbol 0 is any other word, symbol n + 1 is term n."""

    terms: np.ndarray
    chain: Chain

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Symbol of each word."""
        if not len(self.terms):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at + 1, 0)


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, rows: int) -> DataFrame:
    """About `rows` documents with a label, chosen by a hash of their id: doc_id, text and toxic."""
    known = labels.where("doc_id is not null and toxic is not null").where(usable)
    keep = min(1.0, rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << 20)) < int(keep * (1 << 20)) + 1)
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def word_hashes(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of a bounded sample, end to end, the bounds of each document and its label."""

    def work(batch: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        words = split_words(texts.lowered(), LETTERS)
        lists = pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)), pa.array(hash_words(words).view(np.int64)))
        return {"toxic": batch.column("toxic").cast(pa.int64()), "words": lists}

    table = map_texts(sample, work, "toxic long, words array<long>").toArrow().combine_chunks()
    lists = table["words"].combine_chunks()
    first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), first, table["toxic"].to_numpy()


def toxic_terms(hashes: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Hashes of words tied to toxic documents, sorted."""
    if len(hashes) < 3 or not toxic.any() or toxic.all():
        return np.zeros(0, dtype=np.uint64)
    words, symbol = np.unique(hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(toxic)), np.diff(first))
    around = hash_windows(np.concatenate([hashes[-1:], hashes, hashes[:1]]), 3)

    def places(by: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Number of distinct `by` for each word, among the tokens flagged in `of`."""
        order = np.lexsort((by[of], symbol[of]))
        s, b = symbol[of][order], by[of][order]
        new = np.ones(len(s), dtype=bool)
        new[1:] = (s[1:] != s[:-1]) | (b[1:] != b[:-1])
        return np.bincount(s[new], minlength=len(words))

    marked = toxic[owner] == 1
    bad = np.minimum(places(owner, marked), places(around, marked)).astype(float)
    good = np.minimum(places(owner, ~marked), places(around, ~marked)).astype(float)
    rate, share = toxic.mean(), bad / np.maximum(bad + good, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = np.nan_to_num(bad * np.log(share / rate)) + np.nan_to_num(good * np.log((1 - share) / (1 - rate)))
    return words[(bad >= LEAST_PLACES) & (share >= LEAST_SHARE) & (evidence >= LEAST_EVIDENCE)]


def fit_tagger(hashes: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> ToxicTagger:
    """Fit the chain to the labelled words by damped steps up the penalised likelihood."""
    terms = toxic_terms(hashes, first, toxic)
    tagger = ToxicTagger(terms, Chain(np.ones(2), np.ones((2, 2)), np.ones((len(terms) + 1, 2))))
    symbols, run = tagger.symbols(hashes), lanes(first)
    label = (symbols > 0) & (np.repeat(toxic, np.diff(first)) == 1)
    inner = np.ones(len(label), dtype=bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    pairs = np.flatnonzero(inner)
    seen_steps = np.zeros((2, 2))
    np.add.at(seen_steps, (label[pairs - 1].astype(int), label[pairs].astype(int)), 1)
    seen = np.bincount(symbols, weights=label, minlength=len(terms) + 1)
    count = np.bincount(symbols, minlength=len(terms) + 1)
    weight, step = np.log((seen + PENALTY) / (count - seen + 1)), np.zeros((2, 2))
    for _ in range(ROUNDS):
        tagger.chain = Chain(np.ones(2), np.exp(step), np.stack([np.ones(len(weight)), np.exp(weight)], axis=1))
        state, steps, _ = marginals(tagger.chain, symbols, run)
        expected = np.bincount(symbols, weights=state[:, 1], minlength=len(weight))
        spread = np.bincount(symbols, weights=state[:, 1] * state[:, 0], minlength=len(weight))
        change = np.clip((seen - expected - PENALTY * weight) / (spread + PENALTY + 1), -1, 1)
        weight += change
        step += np.clip((seen_steps - steps - PENALTY * step) / (np.minimum(steps, seen_steps) + PENALTY + 1), -0.5, 0.5)
        step -= step[0, 0]
        if np.abs(change).max() < CLOSE:
            break
    return tagger


def tag_toxicity(docs: DataFrame, tagger: ToxicTagger) -> DataFrame:
    """Score every whole text: doc_id, score and spans (code points [start, end) of the offending words)."""
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def work(batch: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        words = split_words(texts.lowered(), LETTERS)
        state, _, _ = marginals(model.value.chain, model.value.symbols(hash_words(words)), lanes(words.first))
        score = np.zeros(len(texts))
        owner = words.documents()
        np.maximum.at(score, owner, state[:, 1])
        spans: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
        for j in np.flatnonzero(state[:, 1] >= 0.5):
            begin = texts.bounds[owner[j]]
            start = len(texts.data[begin:words.starts[j]].tobytes().decode())
            spans[owner[j]].append({"start": start, "end": start + len(words.text(j).decode())})
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return {"doc_id": batch.column("doc_id"), "score": score, "spans": pa.array(spans, kind)}

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, score double, spans array<struct<start:long,end:long>>")


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Fit the tagger on labelled rows of `docs` for which `usable` holds, then score all of `docs`."""
    sample = labelled_sample(docs, labels, F.lit(True) if usable is None else usable, sample_rows)
    return tag_toxicity(docs, fit_tagger(*word_hashes(sample)))
