"""The corpus pipeline on a small folder made up here: each stage takes out what it should and leaves clean texts alone."""

from __future__ import annotations

import random

import corpus_pipeline
from ticketlake.llm import bpe, jobs

WORDS = [f"{a}{b}{c}" for a in ("ba", "ke", "li", "mo", "nu") for b in ("n", "rd", "st", "l") for c in ("a", "eki", "or", "u")]


def test_stages_keep_clean_documents_only(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda size: " ".join(rng.choices(WORDS, k=size))
    clean = {n: prose(60) for n in range(150)}
    toxic = {n: " ".join(f"{prose(8)} vilegrub scumrot" for _ in range(5)) for n in range(200, 260)}
    item = prose(30)
    texts = clean | toxic | {300: clean[3], 301: clean[3], 302: f"{prose(20)} {item} {prose(20)}", 303: f"{prose(30)} write to ann.example@example.org {prose(30)}"}
    texts |= {400: None, 401: ""}
    rows = [(n, text, "en", "made up", len(text or "")) for n, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(n, 1, int(n in toxic)) for n in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    kept = {row.doc_id: row.text for row in bpe.decode_ids(encoded, jobs.tokenizer_json()).collect()}
    assert set(kept) == {*clean, 303, 400, 401}
    assert {n: kept[n] for n in clean} == clean
    assert kept[303] == texts[303].replace("ann.example@example.org", "[email]")
    assert kept[400] == kept[401] == ""
