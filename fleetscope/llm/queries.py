"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.alignment import align_tokens
from fleetscope.llm.classifier import score_documents
from fleetscope.llm.corpus import load, rebalance_documents, resolve_vocabulary_path
from fleetscope.llm.expressions import null_to_empty, words
from fleetscope.llm.jaccard import JaccardJoinConfig, near_duplicate_groups
from fleetscope.llm.line_dedup import dedup_lines
from fleetscope.llm.minhash import MinHashConfig, minhash_groups
from fleetscope.llm.mixing import (
    Marginal,
    MixtureConfig,
    vocabulary_topic,
    with_sample_selection,
)
from fleetscope.llm.packing import pack_pieces, tokenize_pieces
from fleetscope.llm.periodic_runs import find_periodic_runs, longest_run
from fleetscope.llm.pii import DISCOVERED_KIND, FORMATS, find_personal_data
from fleetscope.llm.quality_rules import apply_quality_rules
from fleetscope.llm.sharding import ShardingConfig, shard_documents
from fleetscope.sources.workspace import staged

MIN_QUALITY_SCORE = 0.3
N_TOPICS = 8
PACKING_VOCABULARY = "word_bpe_49k.json"
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

LINE_DEDUP_SQL = (Path(__file__).parent / "sql/line_dedup.sql").read_text(
    encoding="utf-8"
)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling probability in the balanced mixture and draw the sample."""
    features = _load_documents(spark, data_dir).select(
        "doc_id",
        "source",
        "lang",
        vocabulary_topic("text", N_TOPICS).alias("topic"),
        F.size(words("text")).cast("long").alias("n_tokens"),
    )
    return with_sample_selection(
        staged(features), build_balanced_mixture("topic", "n_tokens")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates transitively at a Jaccard threshold of 0.85 on 4-word shingles."""
    docs = load(spark, data_dir, "documents")
    return near_duplicate_groups(docs, JaccardJoinConfig(width=4, threshold=0.85))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels for evaluation."""
    scores = score_documents(
        _load_documents(spark, data_dir), load_training_labels(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts per validated format."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", entries)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    validated_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return find_personal_data(_load_documents(spark, data_dir)).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND).alias("n_discovered"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by at least three documents and hash each document's remaining text."""
    text_digest = F.sha2(null_to_empty("text"), 256).alias("kept_sha256")
    return dedup_lines(_load_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", text_digest
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the default quality rules and list the ones it fails."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_quality_rules(_load_documents(spark, data_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def kd_tree_sharding(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Partition documents into shards of similar byte size by language, source and length.

    Shards are balanced by size rather than assigned by key, so ``grown_shard`` (a document's
    shard if one more shard were added) is always null.
    """
    log_length = F.log1p(F.octet_length(null_to_empty("text")))
    config = ShardingConfig(["lang", "source", log_length], n_shards=n_shards)
    return shard_documents(load(spark, data_dir, "documents"), config).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences, with a checksum of each chunk's token ids."""
    chunks = tokenize_with_checksums(_load_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(chunks.drop("ids"))


def cross_tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two vocabularies and hash the alignment groups."""
    vocab_paths = [
        resolve_vocabulary_path(name, tokenizer_dir) for name in ALIGNED_VOCABULARIES
    ]
    digest = F.when(F.col("n_groups") > 0, F.sha2("alignment", 256)).otherwise("")
    aligned = align_tokens(load(spark, data_dir, "documents"), *vocab_paths)
    return aligned.withColumn("groups_sha256", digest).drop("alignment")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one document per MinHash cluster, at a similarity threshold of 0.8 on 4-word shingles."""
    return minhash_groups(
        _load_documents(spark, data_dir), MinHashConfig(width=4, threshold=0.8)
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's longest periodic run and digests of all runs and the collapsed text."""

    def format_run(run: Column) -> Column:
        return F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    length = F.col("longest.length")
    period = F.col("longest.period")
    return (
        find_periodic_runs(docs)
        .withColumn("longest", longest_run("runs"))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.*",
            F.call_function("div", 1000 * length, period).alias("exponent_milli"),
            F.sha2(F.concat_ws("", F.transform("runs", format_run)), 256).alias(
                "runs_sha256"
            ),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def build_balanced_mixture(topic: Column | str, tokens: Column | str) -> MixtureConfig:
    """Build a mixture config that samples half of all tokens.

    Large sources are downweighted strongly; large languages and topics are downweighted mildly.
    """
    marginals = [
        Marginal(topic, exponent=0.9),
        Marginal("lang", exponent=0.8),
        Marginal("source", exponent=0.5),
    ]
    return MixtureConfig(marginals, tokens, keep_share=0.5)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality labels, excluding the holdout set."""
    labels = load(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", F.col("quality").alias("label"))


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize into chunks with the packing vocabulary, adding ``ids_crc32`` before ``ids``."""
    chunks = tokenize_pieces(
        docs, resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "piece", "start", "length", checksum, "ids")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance_documents(load(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
