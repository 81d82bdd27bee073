"""Operators on training text, against plain versions on small rows made up here."""

from __future__ import annotations

import json
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ticketlake.llm import bpe, contamination, jobs, language_model, near_duplicates, personal_data, quality_classifier, quality_rules, sharding, toxicity, warc

DOCS = "doc_id long, text string, score double"
WORDS = [f"{a}{b}" for a in ("ba", "ke", "li", "mo", "nu", "ra", "si", "to") for b in ("n", "rd", "st", "l", "mp", "x")]


def sentence(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, repeated and non-ASCII texts."""
    rng = random.Random(1)
    return [None, "", " \n ", "one", "ünï çödé  x  y\n\nz", sentence(rng, 20_000), "same text here", "same text here", sentence(rng, 60)]


def frame(spark, texts):
    return spark.createDataFrame([(n if n != 3 else None, text, 0.5) for n, text in enumerate(texts)], DOCS)


def test_ids_decode_to_the_text_and_equal_the_tokenizers_own(spark, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    content = jobs.tokenizer_json()
    whole = tokenizers.Tokenizer.from_str(content)
    texts = [*odd_texts, "<|endoftext|> a  <|endoftext|>", bpe.SEPARATOR + " it's", "don't  stop\t\n 12,3"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = bpe.encode_texts(rows, content)
    ids = {row.doc_id: row.ids for row in encoded.collect()}
    for n, text in enumerate(texts):
        wanted = whole.encode(text or "", add_special_tokens=False).ids
        assert [int.from_bytes(ids[n][i:i + 4], "little") for i in range(0, len(ids[n]), 4)] == wanted
    assert {row.doc_id: row.text for row in bpe.decode_ids(encoded, content).collect()} == {n: text or "" for n, text in enumerate(texts)}
    assert set(json.loads(content)) >= {"model", "added_tokens"}


def test_repeated_words_of_very_long_texts_are_exact(spark):
    """Millions of different windows, of which only the planted ones repeat."""
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(3_000_000)), lambda n: n.cast("string")), F.lit("7 8 9 10 end 500 501 502"))
    row = quality_rules.text_counts(spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"))).collect()[0]
    assert (row.n_words, row.n_repeat_words) == (3_000_008, 14)


def test_long_white_space_is_encoded_like_the_tokenizer_does(spark):
    tokenizers = pytest.importorskip("tokenizers")
    content = jobs.tokenizer_json()
    whole = tokenizers.Tokenizer.from_str(content)
    runs = [" " * 1500, "\n" * 2001, " \n\t" * 900, "\u00a0" * 1200, "x" + " " * 1000, "\u2003 " * 700]
    texts = [part for run in runs for part in (run, f"a{run}b", f"{run}<|endoftext|>{run}1", f"it's {run}{run}\u00a0é")]
    encoder = bpe.word_encoder(content)
    for text in texts:
        assert encoder.encode(text) == whole.encode(text, add_special_tokens=False).ids
    rows = spark.createDataFrame([(1, " " * 3_000_000 + "end"), (2, "a" + "\n" * 3_000_000), (3, "plain words")], "doc_id long, text string")
    encoded = bpe.encode_texts(rows, content)
    assert bpe.decode_ids(encoded, content).select("doc_id", "text").exceptAll(rows).count() == 0


def test_benchmark_windows_are_found_wherever_they_stand(spark, odd_texts):
    rng = random.Random(2)
    items = [(1, sentence(rng, 30)), (2, sentence(rng, 10)), (3, "Only, three words"), (4, None), (None, "one"), (2, sentence(rng, 12))]
    part = " ".join(items[0][1].split()[7:19])
    texts = [*odd_texts, f"{sentence(rng, 40)} {part.upper()} {sentence(rng, 5)}", items[1][1], "x only three words y", " ".join(part.split()[:9])]
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower() if (text or "").isascii() else text or "")
    windows: dict[tuple[str, ...], set[str]] = {}
    for item, text in items:
        words = split(text)
        for n in range(max(len(words) - 9, 1) if words and item else 0):
            windows.setdefault(tuple(words[n:n + 10]), set()).add(str(item))
    found = contamination.find_contamination(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    result = sorted((row.n_words, row.n_hit, tuple(row["items"])) for row in found.collect())
    wanted = []
    for text in texts:
        words, hit, hit_items = split(text), set(), set()
        for window, owners in windows.items():
            for n in range(len(words) - len(window) + 1):
                if tuple(words[n:n + len(window)]) == window:
                    hit.update(range(n, n + len(window)))
                    hit_items |= owners
        wanted.append((len(words), len(hit), tuple(sorted(hit_items))))
    assert result == sorted(wanted)


def test_near_duplicates_equal_all_pairs(spark, odd_texts):
    rng = random.Random(3)
    texts = list(odd_texts)
    for _ in range(4):
        base = [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(90)]
        for edits in (0, 0, 1, 2, 3, 4, 5, 6, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(90)] = "edit" + str(rng.randrange(10**6))
            texts.append(" ".join(copy))
    rows = frame(spark, texts).where("doc_id is not null")
    sets = {}
    for row in rows.collect():
        words = (row.text or "").lower().split() if (row.text or "").isascii() else re.findall(r"[^\x20\x09-\x0d]+", row.text)
        sets[row.doc_id] = {tuple(words[n:n + 5]) for n in range(max(len(words) - 4, 1))} if words else set()
    component = {n: n for n in sets}
    links = [(a, b) for a, b in combinations(sorted(sets), 2) if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    grouped = near_duplicates.group_near_duplicates(frame(spark, texts)).where("doc_id is not null").collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in grouped} == {n: (len(sets[n]), component[n]) for n in sets}


def test_large_bands_keep_all_their_links(spark, monkeypatch):
    rng = random.Random(4)
    base = [f"w{n}" for n in range(80)]
    texts = [" ".join(base[:n] + ["new" + str(rng.random())] + base[n + 1:]) for n in range(0, 80, 2)]
    rows = frame(spark, texts).where("doc_id is not null")
    wanted = sorted(near_duplicates.group_near_duplicates(rows, least=0.88).collect())
    monkeypatch.setattr(near_duplicates, "SMALL", 1)
    assert sorted(near_duplicates.group_near_duplicates(rows, least=0.88).collect()) == wanted


def test_copies_linked_only_through_their_original_stay_in_its_group(spark):
    rng = random.Random(9)
    base = [f"w{n}" for n in range(200)]
    texts = []
    for n in range(1500):
        copy = list(base)
        for at in rng.sample(range(5, 195, 6), 4):
            copy[at] = f"edit{n}x{at}"
        texts.append(" ".join(copy))
    texts.append(" ".join(base))
    grouped = near_duplicates.group_near_duplicates(frame(spark, texts).where("doc_id is not null"))
    assert grouped.where("component_id != 0").count() == 0


def test_toxic_terms_are_learnt_and_located(spark, odd_texts):
    rng = random.Random(5)
    texts = [f"{sentence(rng, 30)} {'Vile, ' * (n % 4 == 0)}{sentence(rng, 10)}" for n in range(160)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(120)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = {row.doc_id: row for row in toxicity.score_toxicity(docs, labels).collect()}
    assert all((scored[n].score >= 0.5) == (n % 4 == 0) for n in range(160))
    assert [texts[120][span.start:span.end] for span in scored[120].spans] == ["Vile"]
    others = toxicity.score_toxicity(frame(spark, odd_texts), labels.limit(0)).collect()
    assert len(others) == len(odd_texts) and all(0 <= row.score < 0.5 and not row.spans for row in others)


def test_quality_is_told_from_held_out_texts(spark, odd_texts):
    rng = random.Random(6)
    texts = [re.sub(" ", " $$ ", sentence(rng, 60)) if n % 3 == 0 else sentence(rng, 60) for n in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(100)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(docs, labels).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 3 > 0) for row in scored)
    assert all(0 <= row.score <= 1 for row in quality_classifier.score_quality(frame(spark, odd_texts), labels).collect())


def test_rules_count_and_weigh(spark, odd_texts):
    rng = random.Random(7)
    texts = [*odd_texts, "a b c d a b c a b c\nx\nx\n\n \nx", *(sentence(rng, 150) for _ in range(40)), *(sentence(rng, 150).replace(" ", " ## ") for _ in range(6))]
    judged = quality_rules.judge_quality(frame(spark, texts).withColumn("doc_id", F.coalesce("doc_id", F.lit(3)))).collect()
    counts = {row.doc_id: (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) for row in judged}
    assert counts[0] == counts[1] == counts[2] == (0, 0, 0, 0, 0)
    assert counts[len(odd_texts)] == (13, 13, 0, 2, 9)
    assert [row.doc_id for row in judged if row.n_words > 100 and row.good < 0.5 and row.doc_id > len(odd_texts)] == list(range(len(texts) - 6, len(texts)))


def test_language_scores_are_probabilities(spark, odd_texts):
    rng = random.Random(8)
    docs = frame(spark, [*odd_texts, *(sentence(rng, 50) for _ in range(30))])
    scored, tokens = language_model.score_language(docs)
    rows = scored.collect()
    assert tokens == sum(row.n_tokens for row in rows) and all(row.n_known == row.n_tokens for row in rows)
    assert all(row.score < 0 and row.word_score < 0 for row in rows)
    assert language_model.score_language(docs.limit(0))[0].count() == 0


def test_personal_data_spreads_from_sure_mentions(spark):
    # Numbers and addresses made up for the test.
    texts = ["mail a.b@c.example.org, 10.0.0.300 or 10.0.0.30", "call +1 (017) 555-7713, later 017 555-7713", "017 555-7713", None, "", "4111 1111 1111 1111 / 4111 1111 1111 1112"]
    docs = spark.createDataFrame([(n, text, None) for n, text in enumerate(texts)], "doc_id long, text string, spans string")
    found = {row.doc_id: [(span.kind, texts[row.doc_id][span.start:span.end]) for span in row.spans] for row in personal_data.find_personal_data(docs).collect()}
    assert found[0] == [("email", "a.b@c.example.org"), ("ip", "10.0.0.30")]
    assert found[1] == [("phone", "+1 (017) 555-7713"), ("phone", "017 555-7713")]
    assert found[2] == found[3] == found[4] == [] and found[5][0] == ("card", "4111 1111 1111 1111")
    masked = {row.doc_id: row.text for row in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "mail [email], 10.0.0.300 or [ip]" and masked[3] is None


def test_archived_pages_come_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 64)
    pages = [(1, "http://a.example", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/ x\r\ny", None), (4, "", "long " * 900), (None, "u", "<p>é</p>"), (2, None, "<p>é</p>")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_bundles(rows, warc.archive_folder(rows))
    read = sorted(warc.read_records(index).collect(), key=str)
    assert sorted((row.page_id or 0, row.record_type, row.refers_to, row.payload_bytes) for row in read) == [
        (0, "response", None, 9), (1, "revisit", 2, 9), (2, "response", None, 9), (2, "response", None, 9), (3, "response", None, 0), (4, "response", None, 4500)
    ]
    assert {row.payload.decode() for row in read if row.payload is not None} == {"<p>é</p>", "", "long " * 900}
    assert warc.read_records(index.where("page_id = 4")).count() == 1


def test_shards_fit_and_split_only_when_needed(spark, tmp_path):
    values = [(n % 40 if n < 200 else 7, "x" * (n % 30), "a") for n in range(400)] + [(1000, "y" * 900, "b"), (None, None, None)] + [(5, "z" * 90, "same")] * 50
    rows = spark.createDataFrame(values, "doc_id long, text string, bits string").withColumn("shard", F.lit("old"))
    written = sharding.write_shards(rows, str(tmp_path / "small"), limit=500)
    assert sorted(map(str, written.drop("shard").collect())) == sorted(map(str, rows.drop("shard").collect()))
    sizes = written.groupBy("shard").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("bytes"), F.count("*").alias("n")).collect()
    assert all(row.bytes <= 500 or row.n == 1 for row in sizes)
    assert len(list((tmp_path / "small").glob("shard=*/*.parquet"))) == len(sizes)
    names = {row.shard for row in sizes}
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    assert sharding.write_shards(rows, limit=10**6).select("shard").distinct().count() == 1
    assert sharding.write_shards(rows.limit(0)).count() == 0


def test_archives_are_read_back_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 2000)
    monkeypatch.setattr(warc, "READ_BYTES", 4000)
    rows = spark.range(300).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.sha2(F.col("id").cast("string"), 512).alias("html"))
    read = warc.read_records(warc.write_bundles(rows, warc.archive_folder(rows)))
    assert read.count() == 300 and read.rdd.getNumPartitions() > 4
