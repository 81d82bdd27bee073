"""Find benchmark passages in documents by winnowing.

Of the word 5-grams in every 10-word window, only the one with the smallest hash is kept as a fingerprint (Schleimer,
Wilkerson and Aiken, 2003). Equal windows keep equal fingerprints, so every shared run of 10 words or more shares at
least one. Fingerprints of documents and of benchmark items are joined, and each match is extended word by word to
both sides; it counts if the shared run has 10 words. An item of fewer words is one window, matched whole.

Before the join, a bit table of fixed size drops document fingerprints that no benchmark item has. With more
benchmark text the table lets more through, which costs time but changes no result.

Null and empty texts have no words, hit nothing and are hit by nothing. Benchmark rows without an id are ignored.
Rows that share a doc_id are judged each by its own text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tasks import long_lists, map_texts, settle
from ticketlake.llm.words import LETTERS, Texts, hash_windows, hash_words, mix, split_words, window_starts

WINDOW = 10
GRAM = 5
#: Words to each side of a fingerprint that a window holding it can reach.
REACH = WINDOW - GRAM
SPAN = GRAM + 2 * REACH
FILTER_BITS = 1 << 26


def winnow(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the kept 5-grams: the rightmost smallest one of each window."""
    grams = hash_windows(hashes, GRAM)
    at = window_starts(first, WINDOW)
    kept, least = at, grams[at]
    for offset in range(1, WINDOW - GRAM + 1):
        other = grams[at + offset]
        lower = other <= least
        kept, least = np.where(lower, at + offset, kept), np.where(lower, other, least)
    flags = np.zeros(len(grams), dtype=bool)
    flags[kept] = True
    kept = np.flatnonzero(flags)
    return kept, grams[kept]


def short_windows(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all runs of `length` words."""
    at = window_starts(first, length)
    return at, mix(hash_windows(hashes, length)[at] ^ np.uint64(length))


def surroundings(hashes: np.ndarray, first: np.ndarray, at: np.ndarray, length: int, outside: int) -> np.ndarray:
    """Hashes of the words that decide a match at each place: around a 5-gram, or those of a short window.

    Places outside the text hold `outside`.
    """
    low, high = (-REACH, GRAM + REACH) if length == WINDOW else (0, length)
    words = at[:, None] + np.arange(SPAN) + low
    text = np.searchsorted(first, at, side="right") - 1
    valid = (words >= first[text][:, None]) & (words < np.minimum(first[text + 1], at + high)[:, None])
    return np.where(valid, hashes[np.clip(words, 0, len(hashes) - 1)], np.uint64(outside))


def fingerprints(rows: DataFrame, key: str, lengths: list[int] | None, wanted: np.ndarray | None) -> DataFrame:
    """One row per text (place -1, with its number of words) and one per fingerprint.

    `lengths` lists the lengths below 10 for which all runs of words count; None stands for benchmark items, where
    a text of fewer than 10 words is one run. `wanted` is the bit table that fingerprints must pass.
    """
    table = None if wanted is None else rows.sparkSession.sparkContext.broadcast(wanted)
    outside = 1 if lengths is None else 0

    def work(batch: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        words = split_words(texts.lowered(), LETTERS)
        hashes, counts = hash_words(words), words.counts()
        found = [(WINDOW, *winnow(hashes, words.first))]
        for length in range(1, WINDOW) if lengths is None else lengths:
            at, prints = short_windows(hashes, words.first, length)
            whole = np.isin(at, words.first[:-1][counts == length]) if lengths is None else slice(None)
            found.append((length, at[whole], prints[whole]))
        columns = [[np.full(len(texts), -1), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.uint64), np.zeros((len(texts), SPAN), np.uint64)]]
        owners = [np.arange(len(texts))]
        for length, at, prints in found:
            if table is not None:
                slot = prints % np.uint64(FILTER_BITS)
                passed = (table.value[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                at, prints = at[passed], prints[passed]
            owner = np.searchsorted(words.first, at, side="right") - 1
            owners.append(owner)
            around = surroundings(hashes, words.first, at, length, outside) if len(at) else np.zeros((0, SPAN), np.uint64)
            columns.append([at - words.first[owner], np.full(len(at), length), prints, around])
        place, length, prints, around = (np.concatenate(parts) for parts in zip(*columns, strict=True))
        owner = np.concatenate(owners)
        return {
            key: batch.column(key).take(pa.array(owner)), "text_key": batch.column("text_key").take(pa.array(owner)),
            "n_words": counts[owner], "place": place, "length": length, "print": prints.view(np.int64), "around": long_lists(around, SPAN),
        }

    kind = dict(rows.dtypes)[key]
    schema = f"{key} {kind}, text_key long, n_words long, place long, length long, print long, around array<long>"
    return map_texts(rows.select(key, F.xxhash64("text").alias("text_key"), "text"), work, schema)


def bit_table(prints: DataFrame) -> np.ndarray:
    """Bits of the slots that fingerprints fall into; its size does not depend on their number."""
    slot = F.pmod(F.col("print"), F.lit(FILTER_BITS))
    bits = prints.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(print, {FILTER_BITS}) & 63 as int))")).alias("bits"))
    cells = bits.toArrow()
    table = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return table


def run_length(side: range) -> Column:
    """Number of equal words from the fingerprint outwards, up to the first difference."""
    equal, total = F.lit(True), F.lit(0)
    for n in side:
        equal = equal & (F.col("around")[n] == F.col("item_around")[n])
        total = total + equal.cast("int")
    return total


def shared_runs(marks: DataFrame, items: DataFrame) -> DataFrame:
    """Join fingerprints and extend each match: doc_id, text_key, item_id and the shared words [start, end)."""
    matches = marks.join(
        items.select("item_id", "print", F.col("length").alias("item_length"), F.col("around").alias("item_around")).distinct(), "print"
    ).where("length = item_length")
    left, right = run_length(range(REACH - 1, -1, -1)), run_length(range(REACH + GRAM, SPAN))
    same = F.lit(True)
    for n in range(REACH, REACH + GRAM):
        same = same & (F.col("around")[n] == F.col("item_around")[n])
    long = matches.where(F.col("length") == WINDOW).where(same).withColumns({"left": left, "right": right}).where(F.col("left") + F.col("right") >= REACH)
    whole = F.slice("around", 1, F.col("length").cast("int")) == F.slice("item_around", 1, F.col("length").cast("int"))
    short = matches.where((F.col("length") < WINDOW) & whole).withColumns({"left": F.lit(0), "right": F.col("length").cast("int") - GRAM})
    return long.unionByName(short).select(
        "doc_id", "text_key", "item_id", (F.col("place") - F.col("left")).alias("start"), (F.col("place") + GRAM + F.col("right")).alias("end")
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, n_words, n_hit, items (ids of the benchmark items found, sorted) and text_key.

    `n_hit` counts words inside any shared window.
    """
    items = settle(fingerprints(benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null"), "item_id", None, None).where("place >= 0"))
    lengths = sorted(row.length for row in items.where(F.col("length") < WINDOW).select("length").distinct().collect())
    marks = settle(fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", lengths, bit_table(items)))
    runs = shared_runs(marks.where("place >= 0").drop("n_words"), items)
    hits = runs.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(
        F.sort_array(F.collect_set("item_id")).alias("items"), F.collect_set(F.struct("start", "end")).alias("runs")
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("runs", lambda run: F.sequence(run["start"], run["end"] - 1)))))
    texts = marks.where("place = -1").select("doc_id", "text_key", "n_words")
    found = texts.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
    return found.select(
        "doc_id", "n_words", F.when(F.col("runs").isNull(), 0).otherwise(covered).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "text_key",
    )
