"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept, stored as Parquet, and calls one operator on all of it.
`run` applies them to the table `documents` of a folder; `labels` beside it teaches the quality model.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm import mixing, packing, quality, queries, secrets, simhash
from barsignals.llm.tables import read, row_of, stored, word_count

# Documents that score lower are rejected.
LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality model doesn't reject. Rows without a `doc_id` are judged like others."""
    labels = read(spark, sf_dir, "labels").where(~queries.is_held_out(F.col("doc_id")))
    model = quality.fit(docs, labels)
    return quality.keep_good(docs, model, LEAST_QUALITY)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return simhash.one_of_each(docs, shingle_words=3, max_bits=3)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by a mark."""
    return secrets.without_secrets(spark, docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the weighted mix of sources takes, in its order, as often as it takes them."""
    queue = docs.select(row_of(docs).alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    turns = mixing.mix(queue).select("doc", "size", F.explode("served").alias("turn"))
    text = F.when(F.col("turn.words") < F.col("size"), mixing.first_words(F.col("doc.text"), F.col("turn.words"))).otherwise(F.col("doc.text"))
    kept = {c: F.col("doc")[c] for c in docs.columns} | {"text": text}
    turns = turns.orderBy("turn.finish", "doc.doc_id")
    return turns.select(*(value.alias(name) for name, value in kept.items()))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences, as pieces of documents with their token `ids` and their places.

    A sequence is the `ids` of all rows with its `sequence_id`, in the order of `offset`.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    pieces = stored(packing.token_pieces(docs, path, queries.SEQUENCE_TOKENS), "pieces")
    return packing.pack(pieces, queries.SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
