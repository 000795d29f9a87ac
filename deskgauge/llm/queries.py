"""Predefined queries that apply each corpus operator to a full table in a data directory.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet. For
operators with large outputs, the query returns counts and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from deskgauge.llm import (
    jaccard,
    language,
    mixing,
    neighbours,
    quality,
    secret_scan,
    toxicity,
    url_filter,
    warc,
)
from deskgauge.llm.defaults import sample_default_mix, encode_with_digests, read_table
from deskgauge.llm.shingles import Similarity
from deskgauge.llm.training import in_fold
from deskgauge.llm.url_filter import ALLOW, BLOCK, UrlRule
from deskgauge.scratch import resolve_output_folder

TOXICITY_THRESHOLD = 0.7
NEAR_COPY_SIMILARITY = Similarity(words=4, threshold=0.85)
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes its language's cutoffs."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.apply_quality_rules(documents, labels).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rule", "false_rejection_bound"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(1, 3)
    model = toxicity.train_toxicity_model(documents, labels.filter(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _serialize_spans(col("sentences"), "start", "end").alias("offending_sentences"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the default mix, along with its source's target."""
    sampling_plan = sample_default_mix(read_table(spark, data_dir, "documents"))
    return mixing.allocate_copies_to_rows(sampling_plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def close_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    return jaccard.cluster_similar_documents(
        read_table(spark, data_dir, "documents"), NEAR_COPY_SIMILARITY
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = language.train_language_model(documents.filter(~held_out))
    return language.identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.find_nearest_neighbours(vectors, query_vectors, NUM_NEIGHBOURS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts and digest, plus all secret and value spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    fields = ("kind", "start", "end")
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(
            _serialize_spans(filter_by_kind(*secret_scan.PATTERNS), *fields), 256
        ).alias("base_sha256"),
        _serialize_spans(col("secrets"), *fields).alias("spans"),
        _serialize_spans(col("secrets"), "kind", "value_start", "end").alias(
            "value_spans"
        ),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record index."""
    output_dir = resolve_output_folder(spark, output)
    records = warc.build_page_records(read_table(spark, data_dir, "pages"))
    warc.write_archives(warc.to_chunks(records), output_dir)
    return warc.build_page_index(
        warc.read_archives(spark, output_dir, with_data=False)
    ).drop("url")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to the host link graph."""
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def _serialize_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
