"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, passing extra columns through unchanged regardless
of their names. Text is never truncated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import queries
from fleetscope.llm.classifier import drop_low_quality
from fleetscope.llm.corpus import load, rebalance_documents
from fleetscope.llm.expressions import words
from fleetscope.llm.jaccard import drop_near_duplicates
from fleetscope.llm.line_dedup import drop_duplicate_lines
from fleetscope.llm.mixing import sample_mixture, vocabulary_topic
from fleetscope.llm.packing import pack_pieces
from fleetscope.session import build_session
from fleetscope.sources.workspace import staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Null and blank texts are dropped. Only the text is scored, so duplicate rows get the same result
    and nulls in other columns have no effect. Documents scoring exactly the threshold are kept.
    """
    labels = queries.load_training_labels(spark, sf_dir)
    return drop_low_quality(
        rebalance_documents(docs), labels, queries.MIN_QUALITY_SCORE
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in at least three documents and update ``n_chars``.

    The document with the highest id keeps the line. Rows with the same id count as one document,
    as do rows with a null id. Documents that lose all their words are dropped. Null and empty texts
    pass through unchanged.
    """
    return drop_duplicate_lines(rebalance_documents(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    The lowest id is kept exactly once, even if its row is duplicated. Rows with no words or a null
    id are excluded from clustering.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a balanced mixture of sources, languages and topics.

    A null source or language is treated as a separate category. Texts without words have no tokens
    and are never sampled. Duplicate rows are sampled together.
    """
    topic = vocabulary_topic("text", queries.N_TOPICS)
    token_count = F.size(words("text"))
    return sample_mixture(
        rebalance_documents(docs), queries.build_balanced_mixture(topic, token_count)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text becomes a single end-of-document token. Every row is packed, including
    duplicates and rows with a null id. Other columns are dropped.
    """
    return pack_pieces(queries.tokenize_with_checksums(rebalance_documents(docs)))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results as Parquet."""
    docs = load(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = staged(stage(spark, docs, sf_dir))
    return packing_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.out_dir
    )
