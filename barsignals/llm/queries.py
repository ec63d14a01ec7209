"""The operators over a folder of tables: one function of (spark, folder) for each.

Each reads `<folder>/<table>.parquet` whole and returns one row for each document, piece or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm import minmax, mixing, packing, quality, rules, secrets, simhash, sketches, toxicity, urls
from barsignals.llm.tables import read, stored, word_count, words

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that models are never fitted on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: numbers by kind, all spans as `kind:start:end`, and a digest of the basic kinds."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = secrets.findings(docs, secrets.update_ledger(spark, docs))
    basic = ("assign", "access", "hex")
    joined = lambda xs: F.array_join(F.transform(xs, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, basic), F.sha2(joined(F.filter("findings", lambda x: x["kind"].isin(*basic))), 256).alias("base_sha256"),
                        joined(F.col("findings")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, each with its place in sequences of 2,048 tokens."""
    docs = read(spark, folder, "documents")
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = packing.token_pieces(docs, path, SEQUENCE_TOKENS)
    packed = packing.pack(stored(pieces, "pieces"), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, and the passage that weighed most in it."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = quality.fit(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scores = quality.score(docs, model)
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "passage", "weight")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document, and its toxic words' places."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from each document, in the order of the mix."""
    docs = read(spark, folder, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    taken = F.aggregate("served", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    mixed = mixing.mix(sizes).select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.get("served", F.lit(0))["finish"].alias("finish"))
    return mixed.orderBy(F.col("finish").asc_nulls_last(), "doc_id")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the component of near copies that it belongs to."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of each document and whether it keeps to the limits."""
    found = rules.measured(read(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                        (~failed & rules.within()).alias("kept"), "symbol_ratio", "stop_ratio", "dup_line_ratio", "word_length")


def edited_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited form, which ends like the next document begins."""
    text, half = F.col("text"), F.floor(F.length("text") / 2).cast("int")
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = sketches.with_next(docs, "doc_id", "text")
    edited = F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(F.col("next"), F.lit(1), half))
    pairs = pairs.select("doc_id", F.length(text).cast("long").alias("n_chars"), text, edited.alias("edited"), F.col("next"))
    found = pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                         *(words(F.col(c)).alias(c) for c in ("text", "edited", "next")))
    found = found.select("doc_id", "n_chars", "edited_sha256", *(sketches.sketch(F.col(c)).alias(c) for c in ("text", "edited", "next")))
    return found.select("doc_id", "n_chars", "edited_sha256", sketches.text_form(text).alias("fingerprint"),
                        sketches.text_form(F.col("edited")).alias("edited_fingerprint"),
                        sketches.likeness(text, F.col("edited")).alias("near_edited"), sketches.likeness(text, F.col("next")).alias("near_next"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, by which rule or else by its path template.

    Templates learn from the texts of their pages, which the quality model calls good or bad.
    """
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = quality.fit(docs, labels.where(~is_held_out(F.col("doc_id"))))
    texts = urls.page_texts(read(spark, folder, "pages"))
    page = F.struct("page_id", "url", (F.col("text") != "").alias("has_text"))
    scores = quality.score(texts.select(page.alias("doc_id"), "text"), model)
    good = F.when(F.col("doc_id.has_text"), F.col("score") >= 0.3)
    return urls.judge(stored(scores.select("doc_id.page_id", "doc_id.url", good.alias("good")), "page-labels"), "good")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of documents that share at least 80 % of their four-word shingles, and the one to keep of each."""
    return minmax.near_duplicates(read(spark, folder, "documents"), shingle_words=4, percent=80)
