"""Prebuilt queries that run the operators on the tables at a location, reporting digests in place of large outputs."""

from __future__ import annotations

import hashlib
import os
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    get,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    substring_index,
    when,
)

from pixledger.llm import warc
from pixledger.llm.clustering import cluster_vectors
from pixledger.llm.corpus import in_fold, read_table
from pixledger.llm.curve_packing import pack_along_curve
from pixledger.llm.languages import fit_languages
from pixledger.llm.near_duplicates import find_similarity_classes
from pixledger.llm.neighbours import nearest_neighbours
from pixledger.llm.packing import tokenize_into_pieces, pack_pieces
from pixledger.llm.perplexity import train_model
from pixledger.llm.repeats import find_repeats
from pixledger.llm.tokenizing import Tokenizer, token_count
from pixledger.llm.vector_codes import compress_vectors
from pixledger.operators.skew import salted_join
from pixledger.sources.scratch import new_scratch_path

CAPTURE_TIME = datetime(2025, 7, 1, tzinfo=UTC)


def load_default_tokenizer(
    spark: SparkSession, directory: str | None = None
) -> Tokenizer:
    """Load the 50k byte-level BPE tokenizer from `directory`, which defaults to $TOKENIZER_DIR."""
    return Tokenizer(
        spark,
        os.path.join(directory or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
    )


def token_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    docs = read_table(spark, location, "documents")
    tokenizer = load_default_tokenizer(spark)
    return docs.select(
        "doc_id", tokenizer.round_trip(col("text")).alias("trip")
    ).select(
        "doc_id",
        token_count("trip.ids").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds, flagging the held-out fold."""
    docs = read_table(spark, location, "documents")
    is_held_out = in_fold(4, 2)
    prediction = fit_languages(docs.filter(~is_held_out)).classify(col("text"))
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("predicted")
    )
    return predictions_df.select("doc_id", "held_out", "predicted.*")


def embedding_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20, excluding the embedding itself."""
    embeddings = read_table(spark, location, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, k=20
    )


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of at least 400 bytes, and hash the remaining text.

    Fifty words usually take fewer than 400 bytes, so `n_passage_bytes` also counts duplicate passages of more than
    fifty words, regardless of their byte length.
    """
    passage_bytes = aggregate(
        "passages", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return find_repeats(
        read_table(spark, location, "documents"), length=400, words=51
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
    )


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write the pages as whole-file gzip WARCs, make them seekable, then read back and summarize each record."""
    streams_path = new_scratch_path(spark, "warc-streams")
    seekable_path = new_scratch_path(spark, "warc-members")
    pages = read_table(spark, location, "pages")
    archives = warc.write_archives(
        warc.build_page_records(pages, CAPTURE_TIME), streams_path
    )
    warc.validate_archive_report(
        warc.normalize_archives(archives, seekable_path), pages.count()
    )

    headers = col("headers")
    is_response = headers["warc-type"] == warc.RESPONSE
    size = when(is_response, octet_length("payload")).otherwise(
        col("http_headers")["content-length"].cast("long")
    )
    digest = when(is_response, sha2("payload", 256)).otherwise(
        substring_index(headers["warc-payload-digest"], ":", -1)
    )
    return warc.read_records(warc.read_index(spark, seekable_path)).select(
        headers["page-id"].cast("long").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER copies, page_id), NULL) AS original
    FROM payloads WINDOW copies AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(original IS NULL, 'response', 'revisit') AS record_type,
       original AS refers_to
FROM linked
"""


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share 90% of their three-word shingles."""
    return find_similarity_classes(
        read_table(spark, location, "documents"), words=3, percent=90
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs, load_default_tokenizer(docs.sparkSession), end_id=0
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return the `packing_layout` of the documents table."""
    return packing_layout(read_table(spark, location, "documents"))


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document with a trigram model trained on six of seven folds, flagging the held-out fold."""
    docs = read_table(spark, location, "documents")
    is_held_out = in_fold(7, 2)
    model = train_model(
        docs.filter(~is_held_out), new_scratch_path(spark, "ngram-model")
    )
    return docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.score(col("text")).alias("scored"),
    ).select(
        "doc_id",
        "held_out",
        "scored.n_tokens",
        "scored.n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("scored.unigram_score").alias("base_score"),
        "scored.score",
        "scored.perplexity",
    )


def _components_digest(components: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, components.ravel())).encode()).hexdigest()


def embedding_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Assign embeddings to eight clusters in ten iterations, reporting squared distances and centroid digests."""
    result = cluster_vectors(
        read_table(spark, location, "embeddings"),
        dimensions=64,
        clusters=8,
        rounds=10,
        seed=3,
    )
    inertias = dict(result.assignments.groupBy("cluster").sum("distance").collect())

    def lookup_by_cluster(values: list, element_type: str) -> Column:
        return get(lit(values).cast(f"array<{element_type}>"), "cluster")

    return result.assignments.withColumns(
        {
            "cluster_inertia": lookup_by_cluster(
                [inertias.get(i, 0) for i in range(len(result.centroids))], "long"
            ),
            "inertia": lit(sum(inertias.values())).cast("long"),
            "centroid_sha256": lookup_by_cluster(
                [_components_digest(centroid) for centroid in result.centroids],
                "string",
            ),
        }
    )


def curve_packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Pack related documents together into 2048-token sequences, returning each piece's position and ids checksum."""
    pieces = pack_along_curve(
        read_table(spark, location, "documents"),
        load_default_tokenizer(spark),
        end_id=1,
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def embedding_codes(spark: SparkSession, location: str) -> DataFrame:
    """Quantize each embedding to a four-byte code, with its error, its label's total error and a codebook digest."""
    codebooks, codes_df = compress_vectors(
        read_table(spark, location, "embeddings"),
        "label",
        parts=4,
        entries=256,
        rounds=4,
    )
    # Wrap the join key in a struct to make the join null-safe.
    codes_df = codes_df.withColumn("label", struct("label"))
    label_errors_df = codes_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    return salted_join(
        codes_df, label_errors_df, ["label"], spread_by=["vec_id"]
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(_components_digest(codebooks.entries)).alias("codebooks_sha256"),
    )
