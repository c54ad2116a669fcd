"""The corpus operators applied to whole tables, each reduced to ids, digests and figures."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobshift.llm.chat import format_conversations, read_turns, threads, unescape
from blobshift.llm.frames import save
from blobshift.llm.line_dedup import drop_shared_lines
from blobshift.llm.mixing import mix_sources, word_count
from blobshift.llm.near_duplicates import near_duplicates
from blobshift.llm.packing import pack, token_pieces
from blobshift.llm.prefix_tree import conversation_paths, prefix_tree
from blobshift.llm.secret_scan import secrets
from blobshift.llm.toxicity import learn, toxicity
from blobshift.llm.url_filter import judge_urls
from blobshift.llm.vector_search import is_finite, search, whole_units
from blobshift.llm.warc import archive_pages
from blobshift.sources.tables import read_table

#: Sites judged by hand: (host and path, verdict).
SITES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them ten documents share, and a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs, min_docs=10, min_chars=1).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: block or allow, by the list of sites or by rules mined from the pages it covers."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, SITES).select("page_id", "host", "path", "rule", "verdict", "mined_tokens", "confidence")


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: how its record reads back from the written archives."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return archive_pages(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to_page").alias("refers_to")
    )


CHAT_DIGEST = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def _chat_digest(formatted: pd.Series, loss_spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(formatted, loss_spans, strict=True):
        turns = list(read_turns(text))
        learnt = "".join(unescape(text[s["start"] : s["stop"]]) for s in spans)
        said = "".join(f"{role}\n{words}\n" for role, words in turns)
        rows.append((len(turns), _sha256(said), len(learnt), _sha256(learnt), len(text)))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in CHAT_DIGEST.split(", ")])


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation: what its training text holds, read back from that text."""
    formatted = format_conversations(save(threads(conversations), "messages"))
    digest = F.pandas_udf(_chat_digest, CHAT_DIGEST)("formatted", "loss_spans")
    return formatted.select(F.col("tree").alias("conv_id"), digest.alias("out")).select("conv_id", "out.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the words that a mix with sources weighing 1, 2, 3 in turn takes of it."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(sized, F.col("size"), weight=lambda place, source: place % 3 + 1)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: the training sequence of 1,024 tokens that holds it, and where."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(token_pieces(docs, vocabulary, capacity=1024, end_id=2), capacity=1024)


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the greatest inner product in whole 1/64 units."""
    rows = read_table(spark, tables_dir, "embeddings").where(is_finite(F.col("embedding")))
    vectors = rows.select("vec_id", whole_units(F.col("embedding")).alias("vector"))
    return search(vectors, F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the smallest doc_id among its near copies, its own if it has none."""
    return near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: about one in five, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how likely it is toxic, learnt from the labels outside the held-out part."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = docs.withColumn("found", toxicity(learn(docs, labels), docs))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.evidence",
    )


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: where secrets stand in its text, and how many of each known form."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", secrets(F.col("text")).alias("secrets"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select(
        "doc_id",
        *[of(kind) for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def _join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted ids as text: one row for each node that a batch has ids of."""
    for rows in batches:
        own = rows.groupby("node", sort=False)["conv_id"]
        yield own.agg(first="min", ids=lambda ids: ",".join(map(str, ids))).reset_index()


def _digest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out = []
    rows = chain.from_iterable(zip(b["node"], b["ids"], strict=True) for b in batches)
    for node, texts in groupby(rows, key=lambda r: bytes(r[0])):
        digest = hashlib.sha256()
        for i, (_, text) in enumerate(texts):
            digest.update(b"," * (i > 0) + text.encode())
        out.append((node, digest.hexdigest()))
    yield pd.DataFrame(out, columns=["node", "ends_sha256"])


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per distinct beginning of conversations: who shares it, what follows, and a digest of the ids of those that end there.

    Ids are joined to longer texts wherever they are, and each digest reads these texts in order, one at a time.
    """
    paths = save(conversation_paths(turns, conversations), "conversations")
    order = ["node", "conv_id"]
    ends = paths.select(F.unhex(F.md5("path")).alias("node"), "conv_id").repartitionByRange(*order).sortWithinPartitions(*order)
    joined = ends.mapInPandas(_join_ids, "node binary, first bigint, ids string")
    digests = joined.repartition("node").sortWithinPartitions("node", "first").mapInPandas(_digest_ids, "node binary, ends_sha256 string")
    return prefix_tree(paths).join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
