"""Group near-duplicate documents: SetSketch registers, bands, a joint estimate, and a check on the full sets.

A document is the set of its distinct shingles of words; two are linked if their Jaccard similarity reaches `least`.
Documents with equal sets form one class with one representative. Representatives that agree in a whole band of
register values are candidates. Testing all pairs of a large band would be quadratic, so the work goes in two steps:

1. every member of a band is tested against its smallest id, and the links found give first components;
2. only members of different components are tested against each other, each one outside the band's largest
   component against all the others; in large bands, blocks of registers are compared first.

Pairs left out lie in one component already, so no group is lost, whatever its size. Candidates are first judged by
the likelihood of their registers and then compared on full sets.

Texts without words have an empty set and are linked with nothing. Rows with one doc_id count as one document. A row
without doc_id is linked with nothing and kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.components import connected_components
from ticketlake.llm.sketches import REGISTERS, likely_similar, set_sketches
from ticketlake.llm.tasks import map_texts, settle, stored
from ticketlake.llm.words import NOT_SPACE, Texts, hash_windows, hash_words, mix, split_words, window_starts

SHINGLE = 5
SIMILARITY = 0.8
#: Registers in a band: pairs at similarity 0.8 miss all 64 bands about once in 100,000 times.
BAND = 8
BANDS = REGISTERS // BAND
#: Members of a band whose pairs are made by a join; larger bands are compared in blocks of `BLOCK` members.
SMALL, BLOCK = 32, 512


def shingle_sets(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, end to end, and their bounds; a shorter text is one shingle."""
    words = split_words(texts.lowered(), NOT_SPACE)
    hashes, counts = hash_words(words), words.counts()
    at = window_starts(words.first, length)
    found, owner = [hash_windows(hashes, length)[at]], [np.searchsorted(words.first, at, side="right") - 1]
    for short in range(1, length):
        texts_of = np.flatnonzero(counts == short)
        if len(texts_of):
            found.append(mix(hash_windows(hashes, short)[words.first[:-1][texts_of]] ^ np.uint64(short)))
            owner.append(texts_of)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def sketch_documents(docs: DataFrame, length: int) -> DataFrame:
    """Per row: doc_id, n_shingles, set_key (a digest of the set), bands and registers.

    `bands` holds a hash of each band's registers, which leaves the number of the band when divided by `BANDS`.
    `registers` holds the 16-bit registers that the bands are made of.
    """

    def work(batch: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        elements, bounds = shingle_sets(texts, length)
        sketches = set_sketches(elements, bounds)
        registers = sketches.astype(np.uint64).reshape(len(texts), -1, BAND)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), registers.shape[:2]).copy()
        for n in range(BAND):
            bands = mix(bands ^ registers[:, :, n])
        bands = bands - bands % np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)
        keys = [hashlib.blake2b(elements[a:b].tobytes(), digest_size=16).digest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * bands.shape[1], pa.array(bands.reshape(-1).view(np.int64)))
        return {"doc_id": batch.column("doc_id"), "n_shingles": np.diff(bounds), "set_key": pa.array(keys, pa.binary()), "bands": lists, "registers": [row.tobytes() for row in sketches]}

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, n_shingles long, set_key binary, bands array<long>, registers binary")


def linked(pairs: DataFrame, docs: DataFrame, length: int, least: float, estimate: bool = True) -> DataFrame:
    """Keep the pairs (a, b) of documents whose full sets reach the similarity.

    With `estimate`, pairs that their registers rule out are not compared on full sets.
    """
    pairs = settle(pairs)
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()

    def to_sets(batch: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        elements, bounds = shingle_sets(texts, length)
        registers = [row.tobytes() for row in set_sketches(elements, bounds)] if estimate else [b""] * len(texts)
        return {
            "doc_id": batch.column("doc_id"), "registers": registers,
            "elements": [elements[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
        }

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    sets = stored(map_texts(texts, to_sets, "doc_id long, registers binary, elements binary"), "shingle-sets")
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("registers").alias(f"registers_{name}"), F.col("elements").alias(f"elements_{name}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            elements = [[np.frombuffer(row, np.uint64) for row in batch.column(f"elements_{x}").to_pylist()] for x in "ab"]
            sizes = [np.array([len(row) for row in rows]) for rows in elements]
            keep = np.ones(batch.num_rows, dtype=bool)
            if estimate:
                registers = [np.frombuffer(b"".join(batch.column(f"registers_{x}").to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in "ab"]
                keep = likely_similar(*registers, *sizes, least)
            for n in np.flatnonzero(keep):
                shared = len(np.intersect1d(elements[0][n], elements[1][n], assume_unique=True))
                keep[n] = shared >= least * (sizes[0][n] + sizes[1][n] - shared) - 1e-9
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "registers_a", "registers_b", "elements_a", "elements_b").mapInArrow(run, "a long, b long")


def plausible_pairs(outside: DataFrame, others: DataFrame, bands: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) across the components of large bands whose registers agree often enough.

    Both sides of a band are dealt into blocks, and each pair of blocks is compared as a whole inside a task, so that
    only the pairs worth a closer look become rows, each from the first band that they share. That band is found from
    whole registers, as parts of them may agree in a band where the pair never meets. A pair at the wanted similarity
    fails by chance once in 300,000.
    """
    needed = REGISTERS * least - 4.5 * (REGISTERS * least * (1 - least)) ** 0.5
    blocks = bands.select("band", F.ceil(F.col("outside") / BLOCK).alias("rows"), F.ceil(F.col("size") / BLOCK).alias("columns"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(blocks, "band").select(
            "band", F.pmod(F.xxhash64("doc_id"), F.col(own)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other),
            F.lit(own == "rows").alias("out"), "doc_id", "n_shingles", "component", "registers",
        )

    def compare(table: pa.Table) -> pa.Table:
        flags = table["out"].to_numpy()
        ids, sizes, parts = (table[name].to_numpy() for name in ("doc_id", "n_shingles", "component"))
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        left, right, found = np.flatnonzero(flags), np.flatnonzero(~flags), []
        band = table["band"][0].as_py() % BANDS
        for row in left:
            fits = right[(parts[right] != parts[row]) & (np.minimum(sizes[right], sizes[row]) >= least * np.maximum(sizes[right], sizes[row]) - 1e-9)]
            equal = registers[fits] == registers[row]
            equal = equal & (equal.reshape(-1, BANDS, BAND).all(axis=2).argmax(axis=1) == band)[:, None]
            near = fits[equal.sum(axis=1) >= needed]
            found.append(np.stack([np.full(len(near), ids[row]), ids[near]], axis=1))
        pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    cells = dealt(outside, "rows", "columns").unionByName(dealt(others, "columns", "rows"))
    return cells.groupBy("band", "rows", "columns").applyInArrow(compare, "a long, b long")


def close_in_size(left: str, right: str, least: float) -> F.Column:
    """Whether two set sizes allow the similarity at all."""
    return F.least(left, right) >= least * F.greatest(left, right) - 1e-9


def group_near_duplicates(docs: DataFrame, length: int = SHINGLE, least: float = SIMILARITY) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles and component_id, the smallest doc_id reachable over links."""
    sketches = stored(sketch_documents(docs, length), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    copies = filled.select("doc_id", "set_key").join(classes.where("copies > 1"), "set_key").where("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    copies = settle(copies)
    single = filled.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    members = single.select(F.explode("bands").alias("band"), "doc_id", "n_shingles")
    leaders = members.groupBy("band").agg(F.min(F.struct("doc_id", "n_shingles")).alias("lead"), F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(leaders, "band").select("band", "doc_id", "n_shingles", "lead"), "bands")
    star = members.where("doc_id != lead.doc_id").where(close_in_size("n_shingles", "lead.n_shingles", least)).select(F.col("doc_id").alias("a"), F.col("lead.doc_id").alias("b")).distinct()
    first_links = settle(linked(star, docs, length, least))

    placed = members.drop("lead").join(connected_components(first_links), F.col("doc_id") == F.col("node"), "left").select("band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
    bands = parts.groupBy("band").agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("parts"), F.sum("size").alias("size")).where("parts > 1")
    bands = settle(bands.select("band", "size", F.col("top.component").alias("top"), (F.col("size") - F.col("top.size")).alias("outside")))
    placed = settle(placed.join(bands.select("band", "top", (F.col("size") > SMALL).alias("large")), "band"))
    small = placed.where("not large")
    others = small.select("band", F.col("doc_id").alias("b"), F.col("n_shingles").alias("size_b"), F.col("component").alias("part_b"))
    near = small.where("component != top").join(others, "band").where("component != part_b").where(close_in_size("n_shingles", "size_b", least)).select(F.col("doc_id").alias("a"), "b")
    large = placed.where("large").join(sketches.where("doc_id is not null").select("doc_id", "registers").dropDuplicates(["doc_id"]), "doc_id")
    far = plausible_pairs(large.where("component != top"), large, bands.where(F.col("size") > SMALL), least)
    across = near.unionByName(far).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().join(star, ["a", "b"], "left_anti")
    links = copies.unionByName(first_links).unionByName(linked(across, docs, length, least, estimate=False))
    components = connected_components(links)
    return sketches.join(components, F.col("doc_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
