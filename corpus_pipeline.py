"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, source_dir); its result is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from maturecast.llm.near_copies import drop_near_copies
from maturecast.llm.packing import pack_documents
from maturecast.llm.quality import keep_quality
from maturecast.llm.secrets import redact_secrets
from maturecast.llm.source_mix import mix_sources, take_mix
from maturecast.sources.storage import shared_root


def filter_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return drop_near_copies(docs, width=5, percent=80)


def redact(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source's share; a document can come twice."""
    return take_mix(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", filter_quality),
    ("near copies", deduplicate),
    ("secrets", redact),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; tables go to a new folder under spark.checkpoint.dir."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for place, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{place}-{name.replace(' ', '-')}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
