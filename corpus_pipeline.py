"""Prepare a document corpus for training a language model.

Every stage takes the documents that the stage before it kept:

1. ``quality`` drops documents that look like those labelled as bad,
2. ``near_duplicates`` keeps the first document of each group of near copies,
3. ``decontamination`` drops documents that hold texts of the benchmark,
4. ``secrets`` replaces credentials in the texts by a mark,
5. ``packing`` cuts the token ids of all texts into sequences for training.

All but the last return the columns of the documents, whatever their names.
Null and empty texts score alike in the first stage, are copies of each other in
the second, hold nothing to find in the next two and consist of an end token in
the last. Repeated rows are copies as well: rows that share the id that is kept all stay. A stage writes nothing
but intermediate tables below the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomood.llm import decontaminate, packing, quality, secrets, simhash
from heliomood.session import read_table, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score as good quality; the classifier learns from the labelled ones among them."""
    model = quality.fit_documents(docs, read_table(spark, tables_dir, "labels"))
    score = secrets.unused(docs, "_quality")
    return quality.scored(docs, model, score_col=score).where(F.col(score) >= quality.THRESHOLD).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any text of the benchmark."""
    found = decontaminate.benchmark_overlaps(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of every credential."""
    spans = secrets.unused(docs, "_spans")
    scanned = secrets.scan(docs, secrets.fit(secrets.labelled_samples(docs)), spans_col=spans)
    return secrets.redacted(scanned, spans_col=spans).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of token sequences that each mix the sources as the remaining documents do."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
