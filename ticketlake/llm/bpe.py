"""Byte-level BPE by distinct words: each word of a slice is encoded once, and its ids go to every place it stands.

A text is cut before each white space that follows another character. The tokenizer's own split pattern never joins
the two sides of such a cut, so the ids of the pieces, in order, are the ids of the text. Decoding takes the bytes
of each id from a table of pieces.

The distinct-word table belongs to a slice of a partition. One table for the whole corpus would need a shuffle of
every word position, several times the size of the text.

A null text counts as empty; an empty text has no ids. Repeated rows are encoded alike, each on its own.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tasks import map_texts
from ticketlake.llm.words import NOT_SPACE, Texts, Words, gather, hash_words

ENCODE_BYTES = 8 << 20
SEPARATOR = "<|end of word|>"
#: How byte-level tokenizers split text: contractions, letters, digits, other characters, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for that pattern, which would step back through all of it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}+")


def word_pieces(texts: Texts) -> Words:
    """Cut texts before white space that follows another character; the pieces cover every byte.

    No cut follows a character of two or more bytes that may be white space itself, such as a no-break space.
    """
    data, bounds = texts.data, texts.bounds
    space = ~NOT_SPACE[data]
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = space[1:] & ~space[:-1]
    wide = np.flatnonzero(cut & (np.concatenate([[0], data[:-1]]) >= 0x80))
    lead = np.where(data[wide - 2] >= 0xC0, data[wide - 2], data[np.maximum(wide - 3, 0)])
    cut[wide[np.isin(lead, (0xC2, 0xE1, 0xE2, 0xE3))]] = False
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(cut)
    return Words(data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, bounds))


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}


def piece_table(content: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of every id, end to end, and the bounds of each id's bytes."""
    tokenizer, of = json.loads(content), byte_of_character()
    pieces = {n: bytes(of[c] for c in piece) for piece, n in tokenizer["model"]["vocab"].items()}
    pieces |= {token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]}
    ordered = [pieces.get(n, b"") for n in range(max(pieces) + 1)]
    return np.frombuffer(b"".join(ordered), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(piece) for piece in ordered])])


@dataclass
class WordEncoder:
    """Encoders of a vocabulary: one that splits text as the tokenizer does, and one that takes all of it as one piece."""

    split: tiktoken.Encoding
    whole: tiktoken.Encoding

    def encode(self, word: str) -> list[int]:
        """Ids of one word, however much white space it holds."""
        known, ids, done = self.split.special_tokens_set - {SEPARATOR}, [], 0
        for space in LONG_SPACE.finditer(word):
            # The last character of white space before other text belongs to that text; special tokens stand alone.
            last = space.end() == len(word) or word.startswith(tuple(known), space.end())
            end = space.end() - (not last)
            ids += self.split.encode(word[done:space.start()], allowed_special=known, disallowed_special=())
            ids += self.whole.encode(word[space.start():end])
            done = end
        return ids + self.split.encode(word[done:], allowed_special=known, disallowed_special=())


def word_encoder(content: str) -> WordEncoder:
    """An encoder with the vocabulary of a byte-level tokenizer file, whose merges stand in the order of their ids.

    Besides the file's own special tokens it knows `SEPARATOR`, which keeps apart words that are encoded together.
    """
    tokenizer = json.loads(content)
    of = byte_of_character()
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    ranks = {bytes(of[c] for c in piece): n for piece, n in tokenizer["model"]["vocab"].items() if piece not in special}
    unused = max([*ranks.values(), *special.values()]) + 1
    return WordEncoder(
        tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special | {SEPARATOR: unused}),
        tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}),
    )


def encode_words(encoder: WordEncoder, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, end to end, and the bounds of each word's ids."""
    joined = SEPARATOR.join(words)
    if joined.count(SEPARATOR) >= len(words) or LONG_SPACE.search(joined):  # nothing may be joined
        encoded = [encoder.encode(word) for word in words]
        return np.fromiter(chain.from_iterable(encoded), dtype="<u4"), np.concatenate([[0], np.cumsum([len(ids) for ids in encoded])])
    ids = encoder.split.encode_to_numpy(joined, allowed_special="all")
    cuts = np.flatnonzero(ids == encoder.split.max_token_value)
    bounds = np.concatenate([[0], cuts - np.arange(len(cuts)), [len(ids) - len(cuts)]])
    return np.delete(ids, cuts), bounds


def encode_slice(encoder: WordEncoder, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, end to end, and the bounds of each text's ids."""
    words = word_pieces(texts)
    if not len(words.starts):
        return np.zeros(0, dtype="<u4"), np.zeros(len(texts) + 1, dtype=np.int64)
    _, where, place = np.unique(hash_words(words), return_index=True, return_inverse=True)
    joined = words.data.tobytes()
    distinct = [joined[a:b].decode() for a, b in zip(words.starts[where].tolist(), words.ends[where].tolist(), strict=True)]
    stream, ends = gather(*encode_words(encoder, distinct), place)
    return stream, ends[words.first]


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode the whole `text` of each row: doc_id, n_tokens and ids (packed little-endian unsigned 32-bit integers).

    `tokenizer_json` is the content of a byte-level tokenizer file; its truncation and padding are not applied.
    """
    encoder: list[WordEncoder] = []
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(rows: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        if not encoder:
            encoder.append(word_encoder(content.value))
        ids, bounds = encode_slice(encoder[0], texts)
        return {"doc_id": rows.column("doc_id"), "n_tokens": np.diff(bounds), "ids": binary_column(ids.view(np.uint8), bounds * 4)}

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, n_tokens long, ids binary", limit=ENCODE_BYTES)


def decode_ids(encoded: DataFrame, tokenizer_json: str, column: str = "ids") -> DataFrame:
    """Replace packed ids by the text that they stand for; other columns stay. Broken UTF-8 gives U+FFFD."""
    table: list[tuple[np.ndarray, np.ndarray]] = []
    content = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    others = [name for name in encoded.columns if name != column]
    schema = encoded.select(*others, F.lit("").alias("text")).schema

    def run(batches):
        if not table:
            table.append(piece_table(content.value))
        for batch in batches:
            texts = [
                gather(*table[0], np.frombuffer(ids.as_py() or b"", dtype="<u4"))[0].tobytes().decode("utf-8", "replace")
                for ids in batch.column(column)
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in others), pa.array(texts, pa.string())], [*others, "text"])

    return encoded.mapInArrow(run, schema)


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column over bytes laid end to end."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
