"""Text enrichment: language, sentiment, keywords, tags, products and search.

Tokens are maximal runs of Unicode letters, lower-cased. Each operator
explodes tokens, joins them to a vocabulary (a broadcast reference table) and
aggregates per ticket. The input is already hash-partitioned by ``ticket_id``,
so grouping by ``(ticket_id, ...)`` and joining back on ``ticket_id`` add no
shuffle. Long bodies only add rows to a streaming pipeline; no ticket's
tokens are collected into one value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.text import letter_tokens, word_count
from ticketlake.operators.vocab import lexicon_kind

#: Tickets whose terms one task counts and ranks. Terms take many times the room of their text, which is all that
#: Spark sees when it sizes tasks.
TICKETS_PER_TASK = 20_000

PRIORITY_ORDER = ["Critical", "High", "Medium", "Low", "Very Low"]


def grams(tokens: Column) -> Column:
    """Tokens followed by the bigrams of consecutive tokens ('a b')."""
    pairs = F.zip_with(
        tokens, F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.concat(tokens, F.filter(pairs, lambda x: x.isNotNull()))


def text_of(*cols: str) -> Column:
    """Fields joined by one space, NULL parts counting as empty."""
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def dealt(texts: DataFrame, tickets: int) -> DataFrame:
    """Texts by ticket, in as many partitions as their number asks for; terms can then be grouped where they are."""
    return texts.repartition(-(-max(tickets, 1) // TICKETS_PER_TASK), "ticket_id")


def word_counts(latest: DataFrame) -> DataFrame:
    """Whitespace-separated words in subject and body."""
    return with_word_counts(latest).select("ticket_id", "word_count_subject", "word_count_body")


def with_word_counts(texts: DataFrame) -> DataFrame:
    """Add the numbers of words in subject and body."""
    return texts.withColumns({f"word_count_{c}": word_count(F.col(c)) for c in ("subject", "body")})


def _exploded(df: DataFrame, text: Column, with_grams: bool = False) -> DataFrame:
    toks = letter_tokens(text)
    return df.select("ticket_id", F.explode(grams(toks) if with_grams else toks).alias("token"))


def text_marks(latest: DataFrame, lexicon: DataFrame, kinds: tuple[str, ...] = ("stopword", "sentiment", "type")) -> DataFrame:
    """What the lexicon's words say about each text: `language`, `positive` and `negative` hits, and `type`.

    Stop words and sentiment words are looked up in the body, type words in the subject, all in one pass. Language and
    type are the name with the highest score, with that score. Tickets without any such word have no row.
    """
    # Words are letters only, so a space in front sets the subject's terms apart from the body's.
    in_subject = lambda term: F.concat(F.lit(" "), term)
    looked_up = {
        "stopword": lexicon_kind(lexicon, "stopword").select("term", "kind", F.col("lang").alias("name"), F.lit(1.0).alias("weight")).distinct(),
        "sentiment": lexicon_kind(lexicon, "sentiment").select("term", "kind", F.col("label").alias("name"), F.lit(1.0).alias("weight")).distinct(),
        "type": lexicon_kind(lexicon, "type").select(in_subject(F.col("term")).alias("term"), "kind", F.col("label").alias("name"), "weight"),
    }
    vocab = F.broadcast(reduce(DataFrame.unionByName, [looked_up[kind] for kind in kinds]))
    terms = [letter_tokens(F.col("body"))] if {"stopword", "sentiment"} & set(kinds) else []
    if "type" in kinds:
        terms.append(F.transform(grams(letter_tokens(F.col("subject"))), in_subject))
    toks = latest.select("ticket_id", F.explode(F.concat(*terms)).alias("token"))
    scores = toks.join(vocab, toks["token"] == vocab["term"]).groupBy("ticket_id", "kind", "name").agg(F.sum("weight").alias("score"))
    kind, name, score = F.col("kind"), F.col("name"), F.col("score")
    best = lambda wanted: F.min_by(F.struct("name", "score"), F.when(kind == wanted, F.struct(-score, name)))
    hits = lambda label: F.coalesce(F.sum(F.when((kind == "sentiment") & (name == label), score)), F.lit(0)).cast("bigint")
    return scores.groupBy("ticket_id").agg(
        best("stopword").alias("language"), hits("positive").alias("positive"), hits("negative").alias("negative"), best("type").alias("type")
    )


def language_code() -> Column:
    """Language of a text's marks; 'und' without stop words."""
    return F.coalesce(F.col("language.name"), F.lit("und"))


def sentiment_score() -> Column:
    """Sentiment of a text's marks from -1 to 1: (positive - negative) / hits, 0 without hits."""
    pos, neg = F.coalesce("positive", F.lit(0)), F.coalesce("negative", F.lit(0))
    ratio = (pos - neg).cast("decimal(20,0)") / (pos + neg).cast("decimal(20,0)")
    return F.when(pos + neg == 0, F.lit(0)).otherwise(F.round(ratio, 2)).cast("decimal(3,2)")


def type_name() -> Column:
    """Ticket type of a text's marks; Incident by default."""
    return F.coalesce(F.col("type.name"), F.lit("Incident"))


def detect_language(latest: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Language with most stop-word hits in the body; 'und' without hits."""
    out = latest.select("ticket_id").join(text_marks(latest, lexicon, ("stopword",)), "ticket_id", "left")
    return out.select(
        "ticket_id", language_code().alias("language_code"), F.coalesce("language.score", F.lit(0)).cast("int").alias("hits")
    )


def score_sentiment(latest: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Body sentiment from -1 to 1: (positive - negative) / hits, 0 without hits."""
    out = latest.select("ticket_id").join(text_marks(latest, lexicon, ("sentiment",)), "ticket_id", "left")
    return out.select(
        "ticket_id",
        F.coalesce("positive", F.lit(0)).cast("int").alias("positive_hits"),
        F.coalesce("negative", F.lit(0)).cast("int").alias("negative_hits"),
        sentiment_score().alias("sentiment_score"),
    )


def _weighted_vote(latest: DataFrame, lexicon: DataFrame, kind: str, text: Column) -> DataFrame:
    """(ticket_id, label, score): summed term weights per label in the text."""
    vocab = F.broadcast(lexicon_kind(lexicon, kind).select("term", "label", "weight"))
    toks = _exploded(latest, text, with_grams=True)
    return (
        toks.join(vocab, toks["token"] == vocab["term"])
        .groupBy("ticket_id", "label")
        .agg(F.sum("weight").alias("score"))
    )


def _best_label(votes: DataFrame) -> DataFrame:
    return votes.groupBy("ticket_id").agg(
        F.min_by(F.struct("label", "score"), F.struct(-F.col("score"), F.col("label"))).alias("_w")
    )


def classify_by_keywords(latest: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Category suggested by weighted keywords of the subject."""
    best = _best_label(_weighted_vote(latest, lexicon, "category", F.col("subject")))
    out = latest.select("ticket_id").join(best, "ticket_id", "left")
    return out.select(
        "ticket_id",
        F.col("_w.label").alias("suggested_category"),
        F.coalesce(F.col("_w.score"), F.lit(0.0)).cast("double").alias("top_score"),
    )


def suggest_type(latest: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Ticket type suggested by subject keywords; Incident by default."""
    out = latest.select("ticket_id").join(text_marks(latest, lexicon, ("type",)), "ticket_id", "left")
    return out.select("ticket_id", type_name().alias("suggested_type"))


def _urgency_rank(label: Column) -> Column:
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(PRIORITY_ORDER, start=1))):
        rank = F.when(label == name, F.lit(i)).otherwise(rank)
    return rank


def suggest_priority(prioritized: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Most urgent priority named by urgency words, else the canonical priority.

    ``prioritized`` holds ticket_id, subject, body and priority_name.
    """
    vocab = F.broadcast(lexicon_kind(lexicon, "urgency").select("term", "label"))
    toks = prioritized.select(
        "ticket_id",
        F.explode(
            F.concat(grams(letter_tokens(F.col("subject"))), grams(letter_tokens(F.col("body"))))
        ).alias("token"),
    )
    hit = (
        toks.join(vocab, toks["token"] == vocab["term"])
        .groupBy("ticket_id")
        .agg(F.min_by(F.col("label"), _urgency_rank(F.col("label"))).alias("_kw"))
    )
    out = prioritized.select("ticket_id", "priority_name").join(hit, "ticket_id", "left")
    return out.select(
        "ticket_id",
        F.coalesce(F.col("_kw"), F.col("priority_name")).alias("suggested_priority"),
        F.col("_kw").isNotNull().alias("by_keyword"),
    )


def auto_tag(latest: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tag labels found in subject and body, in order of first appearance."""
    vocab = F.broadcast(lexicon_kind(lexicon, "tag").select("term", "label"))
    toks = latest.select(
        "ticket_id", F.posexplode(letter_tokens(text_of("subject", "body"))).alias("pos", "token")
    )
    first = (
        toks.join(vocab, toks["token"] == vocab["term"])
        .groupBy("ticket_id", "label")
        .agg(F.min("pos").alias("pos"))
    )
    tagged = first.groupBy("ticket_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "label"))).alias("_t")
    )
    out = latest.select("ticket_id").join(tagged, "ticket_id", "left")
    return out.select(
        "ticket_id",
        F.coalesce(
            F.transform(F.col("_t"), lambda x: x["label"]), F.array().cast("array<string>")
        ).alias("tags"),
    )


def product_tokens(product_catalog: DataFrame) -> DataFrame:
    """Catalogue products with their name tokens and first token."""
    return F.broadcast(
        product_catalog.select(
            "product_key", "product_name", letter_tokens(F.col("product_name")).alias("name_tokens")
        )
        .filter(F.size("name_tokens") > 0)
        .withColumn("first_token", F.col("name_tokens")[0])
        .withColumn("n_tokens", F.size("name_tokens"))
    )


def detect_product(latest: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Product whose name tokens appear consecutively in the subject; NULL for tickets that name none."""
    return latest.select("ticket_id").join(named_products(latest, product_catalog), "ticket_id", "left")


def named_products(latest: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Product of each ticket whose subject names one.

    Longest name wins, then the smallest key. Candidates are found by joining
    each subject token to product first tokens and checking the run that
    follows, so names of any length need no fixed n-gram size.
    """
    products = product_tokens(product_catalog)
    subj = latest.select("ticket_id", letter_tokens(F.col("subject")).alias("toks"))
    toks = subj.select("ticket_id", "toks", F.posexplode("toks").alias("pos", "token"))
    cand = toks.join(products, toks["token"] == products["first_token"]).filter(
        F.slice(F.col("toks"), F.col("pos") + 1, F.col("n_tokens")) == F.col("name_tokens")
    )
    best = cand.groupBy("ticket_id").agg(
        F.min_by(
            F.struct("product_key", "product_name"),
            F.struct(-F.col("n_tokens"), F.col("product_key")),
        ).alias("_p")
    )
    return best.select("ticket_id", "_p.product_key", "_p.product_name")


def extract_keywords(latest: DataFrame, lexicon: DataFrame, k: int = 5) -> DataFrame:
    """Top-k TF-IDF terms of each body, stop words excluded.

    tf = term count / non-stop tokens of the body, df = bodies containing the
    term, score = tf * ln(N / df). N is one scalar computed by Spark.
    """
    stop = F.broadcast(lexicon_kind(lexicon, "stopword").select(F.col("term").alias("token")).distinct())
    bodies = latest.filter(F.col("body").isNotNull())
    n_docs = bodies.count()
    toks = _exploded(dealt(bodies, n_docs), F.col("body")).join(stop, "token", "left_anti")
    tf = toks.groupBy("ticket_id", "token").agg(F.count("*").alias("n"))
    per_doc = Window.partitionBy("ticket_id")
    tf = tf.withColumn("doc_len", F.sum("n").over(per_doc))
    df = tf.groupBy("token").agg(F.count("*").alias("df"))
    scored = tf.join(df, "token").withColumn(
        "score",
        (F.col("n") / F.col("doc_len")) * F.log(F.lit(float(max(n_docs, 1))) / F.col("df")),
    )
    w = Window.partitionBy("ticket_id").orderBy(F.col("score").desc(), F.col("token"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("ticket_id", F.col("rank").cast("int"), F.col("token").alias("term"), "score")
    )


def search_text(latest: DataFrame, terms: list[str], k: int = 10) -> DataFrame:
    """Top-k documents for the query terms by summed TF-IDF.

    weight = tf * ln((N + 1) / (df + 1)) over subject and body tokens. Only
    query-term postings are kept, so the per-term document frequencies form a
    table with one row per query term.
    """
    n_docs = latest.count()
    docs = latest.select("ticket_id", letter_tokens(text_of("subject", "body")).alias("toks"))
    qterms = [t.lower() for t in terms]
    postings = (
        docs.select("ticket_id", F.size("toks").alias("doc_len"), F.explode("toks").alias("term"))
        .filter(F.col("term").isin(*qterms))
        .groupBy("ticket_id", "doc_len", "term")
        .agg(F.count("*").alias("n"))
    )
    dfreq = F.broadcast(postings.groupBy("term").agg(F.count("*").alias("df")))
    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1))
    scores = (
        postings.join(dfreq, "term")
        .withColumn("w", (F.col("n") / F.col("doc_len")) * idf)
        .groupBy("ticket_id")
        .agg(F.sum("w").alias("score"))
        .filter(F.col("score") > 0)
    )
    top = scores.orderBy(F.col("score").desc(), F.col("ticket_id")).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("ticket_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ticket_id", "score")

