"""Table-level jobs built on the corpus operators. Each job takes a SparkSession and a directory of input tables."""

import os
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
    unhex,
)

from quadrille.llm.extraction import extract_main_text, fit_block_tree
from quadrille.llm.filter_audit import audit_filters, flag_duplicates, text_statistics
from quadrille.llm.frames import limit_arrow_batches, with_struct_fields
from quadrille.llm.html_examples import generate_labelled_pages
from quadrille.llm.jaccard import jaccard_join
from quadrille.llm.language import fit_language_model, identify_language
from quadrille.llm.lexical import index_documents, search_documents
from quadrille.llm.mixing import mix_sources
from quadrille.llm.packing import pack_documents
from quadrille.llm.pii import PiiModel, find_pii, fit_pii_model
from quadrille.llm.pii_examples import generate_labelled_sentences
from quadrille.llm.quality import score_quality
from quadrille.llm.search import build_index, quantise, search
from quadrille.llm.token_files import ids_checksum, write_token_files
from quadrille.sources.storage import materialize, resolve_output_folder
from quadrille.sources.tables import table_path

MIX_PARAMS = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def default_vocabulary_path(name: str = WORD_VOCABULARY_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def default_pii_model(spark: SparkSession) -> PiiModel:
    """Fit the PII model on the built-in examples. Cached per session, since it does not depend on the corpus."""
    return fit_pii_model(generate_labelled_sentences(spark))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using Jaccard similarity >= 0.85 on four-word shingles."""
    limit_arrow_batches(spark)
    docs = read_corpus_table(spark, folder, "documents")
    return jaccard_join(docs, shingle_words=4, threshold=0.85, count_links=False)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of the ``is_certain`` spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pii_df = find_pii(
        read_corpus_table(spark, folder, "documents"), default_pii_model(spark)
    )
    certain_spans = F.filter("pii", lambda span: span.is_certain)
    counts = (
        size(F.filter(certain_spans, lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    )
    digest = sha2(format_spans(certain_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *counts, digest, format_spans(col("pii")).alias("spans")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of every document."""
    limit_arrow_batches(spark)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", held_out
    )
    predictions = identify_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(
        read_corpus_table(spark, folder, "pages"),
        fit_block_tree(generate_labelled_pages(spark)),
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every fiftieth embedding, excluding self-matches."""
    limit_arrow_batches(spark)
    vectors = materialize(quantise(read_corpus_table(spark, folder, "embeddings")))
    return search(build_index(vectors), vectors.filter("id % 50 = 0"), k=5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a data mixture 1.5 times the size of the corpus, with at most two epochs per source."""
    mixture = mix_sources(read_corpus_table(spark, folder, "documents"), **MIX_PARAMS)
    return mixture.select("doc_id", "size", "source_size", "target", "taken", "repeats")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document with a model trained on the labelled documents."""
    return score_quality(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "labels"),
    )


def packed_documents(
    spark: SparkSession, folder: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk with a checksum of its token IDs."""
    limit_arrow_batches(spark)
    docs = read_corpus_table(spark, folder, "documents")
    chunks = pack_documents(
        docs, vocabulary_file or default_vocabulary_path(), end_id=END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents removed, and the labelled ones lost, per language for every ordering of five filters.

    The filters drop texts that are short (A), are repetitive (B), have too much uppercase (C), contain symbols (D)
    or duplicate an earlier text (E).
    """
    text = coalesce("text", lit(""))
    derived_cols = {
        "digest": unhex(sha2(text, 256)),
        "has_symbol": text.rlike("[#$%&*|]"),
    }
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "lang", "text"
    )
    stats_df = materialize(
        with_struct_fields(docs, text_statistics(text))
        .withColumns(derived_cols)
        .drop("text")
    )
    labels = read_corpus_table(spark, folder, "labels").groupBy("doc_id")
    labels = labels.agg(
        expr("bool_or(quality = 1) AS is_good"), expr("bool_or(toxic = 1) AS is_toxic")
    )
    failure_conditions = {
        "A": expr("words < 200"),
        "B": expr("100 * distinct_words < 50 * words"),
        "C": expr("100 * capitals > 3 * characters"),
        "D": col("has_symbol"),
        "E": col("is_copy"),
    }
    losses = {"good_lost": col("is_good"), "toxic_lost": col("is_toxic")}
    labelled_df = flag_duplicates(stats_df, "digest").join(labels, "doc_id", "left")
    return audit_filters(
        labelled_df, failure_conditions, part=col("lang"), losses=losses
    )


def tokenized_documents(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    vocabulary_file: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back and return each with a checksum of its token IDs."""
    limit_arrow_batches(spark)
    docs = read_corpus_table(spark, folder, "documents")
    vocabulary_path = vocabulary_file or default_vocabulary_path(BYTE_VOCABULARY_FILE)
    token_files = write_token_files(
        docs, resolve_output_folder(spark, output_dir), vocabulary_path, end_id=0
    )
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32")
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for every benchmark item."""
    limit_arrow_batches(spark)
    index = index_documents(read_corpus_table(spark, folder, "documents"))
    return search_documents(
        index, read_corpus_table(spark, folder, "benchmark"), k=20, key="item_id"
    )
