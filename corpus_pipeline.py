"""A training corpus from raw documents, in five stages.

Every stage takes the documents that the one before it wrote and returns what
goes on: the columns of ``documents`` (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) for all but the last, which returns the token ids of
each piece of text and where it lies in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobshift.llm.frames import save
from blobshift.llm.line_dedup import drop_shared_lines
from blobshift.llm.mixing import mix_sources, word_count, write_out
from blobshift.llm.near_duplicates import keep_one
from blobshift.llm.packing import pack, token_pieces
from blobshift.llm.toxicity import learn, toxicity
from blobshift.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: What 16-bit numbers are below the ids that they stand for.
HALF = 1 << 15


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity, learnt from all labels."""
    index = learn(docs, read_table(spark, sf_dir, "labels"))
    return docs.withColumn("toxicity", toxicity(index, docs)).where("toxicity.score < 0.5").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more share."""
    return _measured(drop_shared_lines(docs, min_docs=10))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one(docs).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many words as come in, with an equal share from every source; small sources repeat up to three times."""
    return _measured(write_out(mix_sources(docs, word_count(F.col("text")))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1,024 tokens: the ``ids`` of a ``sequence_id``, in the order of ``offset``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, vocabulary, keep_ids=True)
    # 50,000 ids fit into 16 bits, which halves what is moved; a larger one would fail here
    packed = pack(pieces.withColumn("ids", F.transform("ids", lambda i: (i - HALF).cast("smallint"))))
    return packed.withColumn("ids", F.transform("ids", lambda i: i.cast("int") + HALF))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mix", mix),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages one after the other, each written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
