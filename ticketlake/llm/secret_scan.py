"""Find secrets by patterns and by a battery of randomness tests on all other long tokens.

Patterns decide the sure ones: values assigned to names such as "password", access keys with a known prefix, and long
hexadecimal strings. Any other token of 16 characters or more is a candidate. Its encoding is the smallest one that has
all of its characters, and three tests ask whether the characters could be drawn evenly and independently from that
alphabet: chi-squared uniformity, the number of runs of digits, capitals and small letters, and serial correlation.

Short ordinary words pass such tests easily, because the tests can hardly tell anything there. So a token that passes
also needs evidence against being ordinary text of its own length: characters repeat far less often than they would
in this corpus, or digits and letters alternate far more often. The Benjamini-Hochberg procedure over all
candidates of the corpus then sets the evidence needed, so that about one in a hundred tokens reported is ordinary text.

Null and empty texts hold no secrets. Repeated rows are read alike, and each one counts as a candidate.
"""

from __future__ import annotations

import math
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tasks import map_texts, settle
from ticketlake.llm.words import Texts

#: Kinds of spans; all but the last one are decided by patterns.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
TOKEN = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
#: Characters in the shortest assigned value.
VALUE = 6

#: Alphabets from small to large; a token belongs to the first one that has all its characters.
ENCODINGS = (
    string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/_-",
)
#: A random token fails the battery this often; this share of the reported tokens may be ordinary text.
FAIL, FALSE = 0.01, 0.01
#: How often ordinary names change between digits, capitals and small letters, per character.
CHANGE = 0.1
#: Steps of evidence, which is minus the natural logarithm of a chance, that are counted apart.
STEP = 0.1


def upper_tail(score: np.ndarray) -> np.ndarray:
    """Chance of a standard normal value above each score."""
    return np.array([math.erfc(x / math.sqrt(2)) / 2 for x in np.asarray(score, dtype=np.float64)])


def skewed_score(value: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    """Standard normal score of counts with a long upper tail, as of a gamma distribution (Wilson-Hilferty)."""
    shape = 9 * (mean / deviation) ** 2
    return (np.cbrt(value / mean) - (1 - 1 / shape)) * np.sqrt(shape)


def coincidences(size: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of the number of equal pairs among `size` characters drawn with the given shares."""
    two, three = (shares**2).sum(), (shares**3).sum()
    pairs, triples = size * (size - 1) / 2, size * (size - 1) * (size - 2) / 6
    return pairs * two, np.sqrt(np.maximum(pairs * (two - two**2) + 6 * triples * (three - two**2), 1e-9))


def changes(size: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of the number of changes between classes of characters drawn with the given shares."""
    once, twice = 1 - (shares**2).sum(), (shares * (1 - shares) ** 2).sum()
    return (size - 1) * once, np.sqrt((size - 1) * (once - once**2) + 2 * (size - 2) * (twice - once**2))


def classes_of(alphabet: str) -> np.ndarray:
    """Class of each character: digit, capital, small letter or sign; digits alone fall into a lower and an upper half."""
    if alphabet == string.digits:
        return np.arange(10) // 5
    return np.array([0 if c.isdigit() else 1 if c.isupper() else 2 if c.islower() else 3 for c in alphabet])


def evidence(tokens: list[bytes], letters: np.ndarray) -> np.ndarray:
    """Evidence that each token is random and no ordinary text; 0 for tokens that fail the battery.

    `letters` counts each byte value in the corpus.
    """
    result = np.zeros(len(tokens))
    bare = [token.rstrip(b"=") for token in tokens]
    left = np.arange(len(tokens))
    for alphabet in ENCODINGS:
        inside = [n for n in left if not bare[n].translate(None, alphabet.encode())]
        left = np.setdiff1d(left, inside)
        inside = np.array([n for n in inside if len(bare[n]) > 2], dtype=np.int64)
        if len(inside):
            result[inside] = weigh([bare[n] for n in inside], alphabet, letters)
    return result


def weigh(tokens: list[bytes], alphabet: str, letters: np.ndarray) -> np.ndarray:
    """Evidence for tokens of one encoding."""
    codes, width = np.frombuffer(alphabet.encode(), dtype=np.uint8), len(alphabet)
    place = np.zeros(256, dtype=np.int64)
    place[codes] = np.arange(width)
    size = np.array([len(token) for token in tokens])
    value, owner = place[np.frombuffer(b"".join(tokens), dtype=np.uint8)], np.repeat(np.arange(len(tokens)), size)
    counts = np.zeros((len(tokens), width))
    np.add.at(counts, (owner, value), 1)
    equal = (counts * (counts - 1)).sum(axis=1) / 2
    kind, near = classes_of(alphabet), owner[1:] == owner[:-1]
    switched = np.bincount(owner[1:][near], (kind[value[1:]] != kind[value[:-1]])[near], len(tokens))

    even = np.full(width, 1 / width)
    mean, deviation = coincidences(size, even)
    uniform = upper_tail(skewed_score(equal, mean, deviation))
    mean, deviation = changes(size, np.bincount(kind) / width)
    runs = 2 * upper_tail(np.abs(switched - mean) / deviation)
    centred = value - np.bincount(owner, value, len(tokens))[owner] / size[owner]
    spread = np.maximum(np.bincount(owner, centred**2, len(tokens)), 1e-9)
    serial = 2 * upper_tail(np.abs(np.bincount(owner[1:][near], (centred[1:] * centred[:-1])[near], len(tokens)) / spread * np.sqrt(size)))
    passed = np.minimum(np.minimum(uniform, runs), serial) * 3 >= FAIL

    # Letters of an alphabet with one case are as common as in the text as a whole, whatever their case there.
    usual = letters[codes] + 1 + (letters[codes ^ 0x20] if alphabet in (alphabet.lower(), alphabet.upper()) else 0)
    mean, deviation = coincidences(size, usual / usual.sum())
    varied = -np.log(np.maximum(upper_tail(-skewed_score(equal, mean, deviation)), 1e-300))
    # Large-deviation bound of the chance that ordinary text changes class so often; halves of digits change at random.
    often = 0.5 if width == 10 else CHANGE
    rate = np.clip(switched / (size - 1), often, 1 - 1e-9)
    mixed = (size - 1) * (rate * np.log(rate / often) + (1 - rate) * np.log((1 - rate) / (1 - often)))
    return np.where(passed, np.maximum(np.maximum(varied, mixed) - math.log(2), 0), 0)


def sure_spans(text: bytes) -> list[tuple[int, int, int]]:
    """Spans that patterns decide: (start, kind, end) in bytes, sorted."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= VALUE]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def other_tokens(text: bytes, sure: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Long tokens that touch no sure span."""
    found, reach, n = [], 0, 0
    for m in TOKEN.finditer(text):
        while n < len(sure) and sure[n][0] < m.end():
            reach, n = max(reach, sure[n][2]), n + 1
        if reach <= m.start():
            found.append((m.start(), m.end()))
    return found


def count_letters(docs: DataFrame) -> np.ndarray:
    """How often each byte value occurs in all texts."""

    def work(_: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        return {"letter": np.arange(256), "n": np.bincount(texts.data, minlength=256)}

    rows = map_texts(docs.select("text"), work, "letter long, n long").groupBy("letter").agg(F.sum("n").alias("n")).collect()
    letters = np.zeros(256)
    for row in rows:
        letters[row.letter] = row.n
    return letters


def needed_evidence(spans: DataFrame) -> float:
    """Least evidence at which the expected share of ordinary tokens stays below `FALSE` (Benjamini-Hochberg)."""
    steps = spans.select(F.explode("spans").alias("s")).where("not s.sure").groupBy(F.floor(F.col("s.evidence") / STEP).alias("step")).count()
    counts = sorted(((row.step, row["count"]) for row in steps.collect()), reverse=True)
    every, above, needed = sum(n for _, n in counts), 0, math.inf
    for step, n in counts:
        above += n
        if math.exp(-step * STEP) * every <= FALSE * above:
            needed = step * STEP
    return needed


SPANS = "array<struct<kind:string,start:long,end:long,sure:boolean,evidence:double>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row: doc_id and spans (kind, code points [start, end), whether a pattern decided it, evidence), in order."""
    letters = count_letters(docs)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("sure", pa.bool_()), ("evidence", pa.float64())]))

    def work(batch: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        spans, tokens, data = [], [], texts.data.tobytes()
        for n, (a, b) in enumerate(zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(), strict=True)):
            text = data[a:b]
            sure = sure_spans(text)
            spans += [(n, a + start, kind, a + end, None) for start, kind, end in sure]
            for start, end in other_tokens(text, sure):
                spans.append((n, a + start, len(KINDS) - 1, a + end, len(tokens)))
                tokens.append(text[start:end])
        strength = evidence(tokens, letters) if tokens else []
        rows: list[list[dict[str, object]]] = [[] for _ in range(len(texts))]
        if spans:
            points = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            for n, start, kind, end, token in sorted(spans, key=lambda s: s[:4]):
                base = points[texts.bounds[n]]
                rows[n].append({
                    "kind": KINDS[kind], "start": int(points[start] - base), "end": int(points[end] - base),
                    "sure": token is None, "evidence": None if token is None else float(strength[token]),
                })
        return {"doc_id": batch.column("doc_id"), "spans": pa.array(rows, span)}

    found = settle(map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work, f"doc_id long, spans {SPANS}"))
    needed = needed_evidence(found)
    return found.withColumn("spans", F.filter("spans", lambda s: s["sure"] | (F.floor(s["evidence"] / STEP) * STEP >= needed)))
