"""Find runs of words that repeat with a period, such as looped passages, and fold them to one period.

A run is a longest stretch of words with smallest period q, at least `LEAST` words and two periods long. Runs are found
in two steps, for a slice of documents at once:

1. Every word of a run stands in it at least twice. A word without an equal one in its segment therefore ends the
   segment; the parts are segments of their own, until no such word is left. Ordinary text falls apart this way.
2. Surviving segments are scanned for lags at which they repeat. Lags are taken in octaves. In each octave, short
   blocks at even distances look up their next equal blocks, which names the lags worth a closer look; a lag is then
   followed to both sides by comparing hashes of whole stretches. The work grows with n log n, so that texts of
   millions of words need no limit.

Null and empty texts have no words and no runs. Rows are read one by one, so repeated rows get equal results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tasks import map_texts
from ticketlake.llm.words import NOT_SPACE, Texts, Words, hash_words, split_words

#: Words in the shortest run.
LEAST = 12
#: After this many rounds of splitting, a round that removes hardly any words is the last one: the scan takes the rest.
ROUNDS, HARDLY = 100, 1000

#: Two primes below 2^31 and a base for each; products fit in 64 bits.
FIELDS = ((np.uint64(2147483647), np.uint64(1103515245)), (np.uint64(2147483629), np.uint64(69069069)))


class Stretches:
    """Compare any two stretches of a sequence by polynomial hashes of its prefixes, modulo two primes."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.fields = []
        for n, (prime, base) in enumerate(FIELDS):
            powers, factor = np.ones(1, dtype=np.uint64), base
            while len(powers) <= self.size:
                powers = np.concatenate([powers, powers * factor % prime])
                factor = factor * factor % prime
            values = (symbols >> np.uint64(32 * n)) % prime
            prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:self.size] % prime) % prime])
            self.fields.append((prime, powers, prefix))

    def keys(self, at: np.ndarray, length: int) -> np.ndarray:
        """A number for the stretch of `length` symbols at each position; equal stretches have equal ones."""
        parts = [(prefix[at + length] + prime - prefix[at]) * powers[self.size - at] % prime for prime, powers, prefix in self.fields]
        return (parts[0] << np.uint64(32)) | parts[1]

    def equal(self, at: np.ndarray, lag: np.ndarray, length: int) -> np.ndarray:
        """Whether the stretch at each position equals the one `lag` symbols later."""
        same = np.ones(len(at), dtype=bool)
        for prime, powers, prefix in self.fields:
            here = (prefix[at + length] + prime - prefix[at]) % prime * powers[lag] % prime
            same &= here == (prefix[at + lag + length] + prime - prefix[at + lag]) % prime
        return same

    def reach(self, at: np.ndarray, lag: np.ndarray, room: np.ndarray, forward: bool) -> np.ndarray:
        """How many symbols from each position on (or before it) equal those `lag` later, up to `room`."""
        done = np.zeros(len(at), dtype=np.int64)
        step = 1 << int(room.max(initial=0)).bit_length()
        while step:
            fits = np.flatnonzero(done + step <= room)
            start = at[fits] + done[fits] if forward else at[fits] - done[fits] - step
            done[fits[self.equal(start, lag[fits], step)]] += step
            step >>= 1
        return done


def neighbours(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of the equal symbol before and after each one in the same document; -1 and the length if there is none."""
    order = np.lexsort((np.arange(len(symbols)), symbols, owner))
    same = (symbols[order][1:] == symbols[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    before, after = np.full(len(symbols), -1), np.full(len(symbols), len(symbols))
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    return before, after


def segments(at: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and end index, in `at`, of the gapless stretch within one document that holds each position."""
    opens = np.ones(len(at), dtype=bool)
    opens[1:] = (np.diff(at) != 1) | (owner[at[1:]] != owner[at[:-1]])
    first = np.flatnonzero(opens)
    part = np.cumsum(opens) - 1
    return first[part], np.append(first[1:], len(at))[part]


def split_at_rare(symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Positions left when segments are split at every symbol that stands in its segment only once."""
    before, after = neighbours(symbols, owner)
    at, rounds = np.arange(len(symbols)), 0
    while len(at):
        first, end = segments(at, owner)
        keep = (end - first >= LEAST) & ((before[at] >= at[first]) | (after[at] <= at[end - 1]))
        left, rounds = at[keep], rounds + 1
        removed, at = len(at) - len(left), left
        if not removed or (rounds > ROUNDS and removed * HARDLY < len(at)):
            break
    return at


def find_runs(symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) over all documents laid end to end, sorted by start, then period."""
    at = split_at_rare(symbols, owner)
    found = [np.zeros((0, 3), dtype=np.int64)]
    if len(at):
        stretches = Stretches(symbols[at])
        first, end = segments(at, owner)
        octave = 1
        while 2 * octave <= (end - first).max():
            found.append(scan_octave(stretches, first, end, octave))
            octave *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch with period q has the periods 2q, 3q, ... as well: the smallest one stays.
    runs = runs[np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)])[:len(runs)]]
    runs = np.stack([at[runs[:, 0]], at[runs[:, 1] - 1] + 1, runs[:, 2]], axis=1) if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def scan_octave(stretches: Stretches, first: np.ndarray, end: np.ndarray, low: int) -> np.ndarray:
    """Runs with periods from `low` to below twice that; `first` and `end` bound the segment of each position."""
    # Such a run equals itself, one period later, over at least `overlap` words, which hold a whole block.
    overlap = min(max(LEAST - q, q) for q in range(low, min(2 * low, LEAST + low)))
    block = (overlap + 1) // 2
    here = np.flatnonzero((np.arange(len(first)) + block <= end) & (end - first >= max(LEAST, 2 * low)))
    _, name = np.unique(stretches.keys(here, block), return_inverse=True)
    span = np.int64(len(first) + 2 * low + 1)
    places = np.sort(name * span + here)
    blocks = np.flatnonzero((here - first[here]) % block == 0)
    key = name[blocks] * span + here[blocks]
    begin, stop = np.searchsorted(places, key + low), np.searchsorted(places, key + 2 * low)
    counts = stop - begin
    offset = np.cumsum(counts) - counts
    match = places[np.repeat(begin - offset, counts) + np.arange(counts.sum())] % span
    start = np.repeat(here[blocks], counts)
    lag = match - start
    inside = match < end[start]
    start, lag = start[inside], lag[inside]
    # Of blocks in a row that repeat at one lag, the first one stands for all.
    order = np.lexsort((start, lag))
    start, lag = start[order], lag[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (lag[1:] != lag[:-1]) | (start[1:] != start[:-1] + block) | (first[start[1:]] != first[start[:-1]])
    start, lag = start[new], lag[new]
    left = start - stretches.reach(start, lag, start - first[start], forward=False)
    right = start + lag + stretches.reach(start, lag, end[start] - start - lag, forward=True)
    whole = right - left >= np.maximum(LEAST, 2 * lag)
    return np.unique(np.stack([left, right, lag], axis=1)[whole], axis=0)


def join_words(words: Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of each document, joined by single spaces."""
    starts, sizes = words.starts[keep], words.ends[keep] - words.starts[keep] + 1
    ends = np.cumsum(sizes)
    source = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    data = words.data[np.minimum(source, max(len(words.data) - 1, 0))]
    data[ends - 1] = 0x20
    joined, kept = data.tobytes(), np.concatenate([[0], np.cumsum(keep)])[words.first]
    cuts = np.concatenate([[0], ends])[kept].tolist()
    return [joined[a:max(b - 1, a)] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def fold_texts(texts: Texts) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Runs (start, length, period) of some texts, the bounds of each text's runs, and the texts without repeats."""
    words = split_words(texts, NOT_SPACE)
    runs = find_runs(hash_words(words), words.documents())
    changes = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(changes, runs[:, 0] + runs[:, 2], 1)
    np.add.at(changes, runs[:, 1], -1)
    bounds = np.searchsorted(runs[:, 0], words.first)
    starts = runs[:, 0] - np.repeat(words.first[:-1], np.diff(bounds))
    return np.stack([starts, runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1), bounds, join_words(words, np.cumsum(changes)[:-1] == 0)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, runs (start, length, period, in words, by start, then period) and the text without repeats.

    `folded` joins the words with single spaces and leaves out each word that a run holds after its first period.
    """
    names = ("start", "length", "period")

    def work(batch: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        runs, bounds, folded = fold_texts(texts)
        rows = pa.StructArray.from_arrays([pa.array(runs[:, n]) for n in range(3)], names)
        return {
            "doc_id": batch.column("doc_id"), "runs": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), rows),
            "folded": pa.array(folded, pa.binary()).cast(pa.string()),
        }

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, runs array<struct<start:long,length:long,period:long>>, folded string")
