"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the columns of ``documents`` and drop any
others. Every stage can also run standalone: it handles nulls, long texts, ties and duplicate rows as documented
by its operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from quadrille.llm.frames import limit_arrow_batches
from quadrille.llm.jaccard import drop_near_duplicates
from quadrille.llm.jobs import (
    END_ID,
    MIX_PARAMS,
    default_pii_model,
    default_vocabulary_path,
    read_corpus_table,
)
from quadrille.llm.language import fit_language_model, has_letter, identify_language
from quadrille.llm.mixing import mix_sources, repeat_documents
from quadrille.llm.packing import pack_documents
from quadrille.llm.pii import redact_pii
from quadrille.sources.storage import resolve_output_folder
from quadrille.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no text, no letters or a low language score, and set ``lang`` to the predicted language.

    The model is trained on all documents with a ``lang`` label. If there are none, all texts with a letter are kept.
    """
    limit_arrow_batches(spark)
    model = fit_language_model(docs)
    if not model.trees:
        return docs.filter(has_letter("text")).select(*COLUMNS)
    identified_df = identify_language(docs, model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", col("lang_pred")).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Keeps the first document of each group and all documents without words.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact_pii(docs, default_pii_model(spark))
    return redacted_df.withColumn("n_chars", length("text").cast("long")).select(
        *COLUMNS
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Repeated documents keep their original ID."""
    return repeat_documents(mix_sources(docs, **MIX_PARAMS)).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 2,048-token sequences, one row per segment. Each copy of a document is packed."""
    limit_arrow_batches(spark)
    return pack_documents(docs, default_vocabulary_path(), end_id=END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage writes a Parquet table to a new shared folder."""
    output_dir = resolve_output_folder(spark, None)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(table_path(output_dir, name))
        docs = read_corpus_table(spark, output_dir, name)
    return docs
