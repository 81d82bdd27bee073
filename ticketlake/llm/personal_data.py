"""Find personal data by patterns and by a skip-chain conditional random field over each document's mentions.

A mention is anything that looks like an address or a long number. Patterns decide the sure ones: e-mail and IP
addresses, card numbers that pass the Luhn check, international phone numbers. The other mentions get a label from a
random field. Neighbouring mentions form a chain, and mentions that repeat one another, written alike or not, are
joined by skip edges, however far apart they stand. Loopy message passing spreads the sure labels along the edges,
so that "017 555-7713" counts as a phone number where the text also has "+1 (017) 555-7713".

The potentials are log ratios of counts over all documents: of kinds per shape of a mention, and of pairs of kinds
along both sorts of edges (piecewise training). Null and empty texts have no mentions. Repeated rows are read alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tasks import map_texts
from ticketlake.llm.words import Texts

KINDS = ("email", "ip", "card", "phone")
#: Labels of mentions: the kinds, and one for all else.
OTHER, LABELS = len(KINDS), len(KINDS) + 1

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9](?:[().\x20-]{0,2}[0-9]){6,}")

#: Mentions this many characters apart, or fewer, are neighbours.
NEAR = 40
#: Digits at the end of a number that must agree for a skip edge.
TAIL = 7
ROUNDS, DAMPING = 12, 0.3
#: Weight of the prior in the potentials, in rows, and the probability from which a span is added.
PRIOR, SURE = 2.0, 0.5
#: Share of the mentions left by the patterns that are personal data nevertheless.
MISSED = 0.05

_MARKS = np.isin(np.arange(256), list(b"0123456789@"))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from left to right; each text position is looked at a bounded number of times."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def sure_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans that the patterns decide: (start, kind, end), sorted."""
    digits = lambda found: re.sub("[^0-9]", "", found)
    spans = [(start, 0, end) for start, end in emails(text)]
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(n) <= 3 and int(n or 0) <= 255 for n in (part.lstrip("0") for part in m[0].split(".")))]
    spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(spans)


@dataclass
class Mentions:
    """Mentions of a slice of documents, and edges between them (pairs of indices): chain and skip."""

    owner: list[int] = field(default_factory=list)
    span: list[tuple[int, int]] = field(default_factory=list)
    shape: list[str] = field(default_factory=list)
    label: list[int] = field(default_factory=list)
    chain: list[tuple[int, int]] = field(default_factory=list)
    skip: list[tuple[int, int]] = field(default_factory=list)

    def add_text(self, owner: int, text: str, sure: list[tuple[int, int, int]]) -> None:
        """Add the mentions of one text: its sure spans, and long numbers outside them (label -1)."""
        found, free = [(start, end, kind) for start, kind, end in sure], 0
        for m in NUMBER.finditer(text):
            while free < len(sure) and sure[free][2] <= m.start():
                free += 1
            if free == len(sure) or sure[free][0] >= m.end():
                found.append((m.start(), m.end(), -1))
        last: dict[str, int] = {}
        before = None
        for start, end, kind in sorted(found):
            here, part = len(self.owner), text[start:end]
            digits = re.sub("[^0-9]", "", part)
            self.owner.append(owner)
            self.span.append((start, end))
            self.label.append(kind)
            self.shape.append("@" if "@" in part else f"{min(len(digits), 20)}{''.join(sorted(set(part) - set('0123456789')))}")
            if before is not None and start - self.span[before][1] <= NEAR:
                self.chain.append((before, here))
            key = part.lower() if "@" in part else digits[-TAIL:]
            if key in last:
                self.skip.append((last[key], here))
            last[key] = before = here


@dataclass
class Field:
    """Log potentials: of labels per shape (and for unknown shapes), and of label pairs on chain and skip edges."""

    shapes: dict[str, np.ndarray]
    unknown: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, mentions: Mentions) -> np.ndarray:
        """Probability of each label at each mention, by damped loopy message passing."""
        own = np.array([self.shapes.get(shape, self.unknown) for shape in mentions.shape]).reshape(-1, LABELS)
        label = np.array(mentions.label, dtype=np.int64)
        fixed = label >= 0
        own[fixed] = np.where(np.arange(LABELS) == label[fixed][:, None], 0.0, -50.0)
        pairs = np.array(mentions.chain + mentions.skip, dtype=np.int64).reshape(-1, 2)
        weights = np.concatenate([np.repeat(self.chain[None], len(mentions.chain), 0), np.repeat(self.skip[None], len(mentions.skip), 0)])
        source, target = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
        weights = np.concatenate([weights, weights.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(pairs))
        sent, belief = np.zeros((len(source), LABELS)), own.copy()
        for _ in range(ROUNDS if len(pairs) else 0):
            fresh = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + weights, axis=1)
            fresh -= fresh.max(axis=1, keepdims=True)
            sent = DAMPING * sent + (1 - DAMPING) * fresh
            belief = own.copy()
            np.add.at(belief, target, sent)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def read_mentions(texts: Texts) -> tuple[Mentions, list[list[tuple[int, int, int]]]]:
    """Mentions and sure spans of a slice; texts without digits and @ are not searched."""
    marks = np.concatenate([[0], np.cumsum(_MARKS[texts.data])])
    mentions, sure = Mentions(), [[] for _ in range(len(texts))]
    for n in np.flatnonzero(np.diff(marks[texts.bounds])):
        text = texts.data[texts.bounds[n]:texts.bounds[n + 1]].tobytes().decode()
        sure[n] = sure_spans(text)
        mentions.add_text(int(n), text, sure[n])
    return mentions, sure


def fit_field(docs: DataFrame) -> Field:
    """Count shapes, and pairs of sure mentions along edges, over all documents."""

    def work(_: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        mentions, _ = read_mentions(texts)
        label = [OTHER if x < 0 else x for x in mentions.label]
        rows = [("shape " + shape, kind, 0) for shape, kind in zip(mentions.shape, label, strict=True)]
        rows += [(what, label[a], label[b]) for what, edges in (("chain", mentions.chain), ("skip", mentions.skip)) for a, b in edges if mentions.label[a] >= 0 <= mentions.label[b]]
        return dict(zip(("what", "a", "b"), (list(column) for column in zip(*rows, strict=True)), strict=True)) if rows else {
            "what": pa.array([], pa.string()), "a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())
        }

    counts = map_texts(docs.select("text"), work, "what string, a long, b long").groupBy("what", "a", "b").count().collect()
    shapes: dict[str, np.ndarray] = {}
    edges = {"chain": np.zeros((LABELS, LABELS)), "skip": np.zeros((LABELS, LABELS))}
    for row in counts:
        if row.what in edges:
            edges[row.what][row.a, row.b] += row["count"]
        else:
            shapes.setdefault(row.what.removeprefix("shape "), np.zeros(LABELS))[row.a] += row["count"]

    def potential(seen: np.ndarray) -> np.ndarray:
        """Chances of a mention that no pattern decides: its shape tells the likely kind, but few have one at all."""
        kinds = (seen[:OTHER] + PRIOR / OTHER) / (seen[:OTHER].sum() + PRIOR)
        return np.log(np.append(MISSED * kinds, 1 - MISSED))

    def pair_potential(seen: np.ndarray, agree: float) -> np.ndarray:
        """Logarithm of how much more often two labels meet than by chance; `agree` is the prior for equal ones."""
        seen = (seen + seen.T) / 2 + PRIOR * (np.eye(LABELS) * agree + 1) / LABELS
        share = seen.sum(axis=0) / seen.sum()
        return np.log(seen / seen.sum() / np.outer(share, share))

    return Field({shape: potential(seen) for shape, seen in shapes.items()}, potential(np.zeros(LABELS)), pair_potential(edges["chain"], 0.0), pair_potential(edges["skip"], 100.0))


def all_spans(field_: Field, texts: Texts) -> list[list[tuple[int, int, int, bool]]]:
    """Spans of each text: (start, kind, end, whether a pattern decided it), sorted."""
    mentions, sure = read_mentions(texts)
    spans = [[(*span, True) for span in row] for row in sure]
    if mentions.owner:
        chance = field_.marginals(mentions)
        for n in np.flatnonzero((np.array(mentions.label) < 0) & (chance[:, :OTHER].max(axis=1) >= SURE)):
            start, end = mentions.span[n]
            spans[mentions.owner[n]].append((start, int(chance[n, :OTHER].argmax()), end, False))
    return [sorted(row) for row in spans]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row: doc_id and spans (kind, code points [start, end), and whether a pattern decided it), in order."""
    model = docs.sparkSession.sparkContext.broadcast(fit_field(docs))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("sure", pa.bool_())]))

    def work(batch: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        rows = [[{"kind": KINDS[k], "start": a, "end": b, "sure": sure} for a, k, b, sure in row] for row in all_spans(model.value, texts)]
        return {"doc_id": batch.column("doc_id"), "spans": pa.array(rows, kind)}

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, spans array<struct<kind:string,start:long,end:long,sure:boolean>>")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Put the name of its kind in brackets in place of each span of `text`; other columns and null texts stay."""
    model = docs.sparkSession.sparkContext.broadcast(fit_field(docs))
    names = docs.columns

    def work(batch: pa.RecordBatch, texts: Texts) -> dict[str, object]:
        column = batch.column("text").to_pylist()
        for n, spans in enumerate(all_spans(model.value, texts)):
            parts, done = [], 0
            for start, kind, end, _ in spans:
                if end > done:
                    parts += [column[n][done:max(start, done)], f"[{KINDS[kind]}]" if start >= done else ""]
                    done = end
            column[n] = "".join([*parts, column[n][done:]]) if spans else column[n]
        return {name: pa.array(column, pa.string()) if name == "text" else batch.column(name) for name in names}

    return map_texts(docs, work, docs.schema)
