"""Predefined reports on a corpus directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.llm.exact_dedup import find_duplicates
from strandloom.llm.importance import resample_by_quality
from strandloom.llm.jaccard_join import find_near_duplicate_groups
from strandloom.llm.lm_scoring import score_documents
from strandloom.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    plan_mix,
    lexical_diversity,
)
from strandloom.llm.packing import chunk_documents, pack_pieces
from strandloom.llm.shingles import SimilarityConfig
from strandloom.llm.substring_dedup import remove_repeats
from strandloom.llm.tables import load_documents, load_table
from strandloom.llm.token_counts import count_tokens
from strandloom.llm.tokenizing import TokenizerFile
from strandloom.llm.url_filter import judge_pages, create_rule_table
from strandloom.sources.scratch import scratch_path

PASSAGE_WORDS = 20
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 512

# Action, host and path of each rule.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated 20-word passages and hash the rest."""
    deduplicated = remove_repeats(load_documents(spark, data_dir), PASSAGE_WORDS)
    return deduplicated.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    docs = load_documents(spark, data_dir)
    pieces = chunk_documents(
        docs, TokenizerFile.load(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document with a cold cache, and flag those over 512 tokens."""
    cache_path = scratch_path(spark, "token-counts")
    counts = count_tokens(
        load_documents(spark, data_dir), TokenizerFile.load(), cache_path
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT).drop(
        "cached"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using a Jaccard threshold of 0.85 on 4-word shingles."""
    return find_near_duplicate_groups(
        load_documents(spark, data_dir), SimilarityConfig(width=4, threshold=0.85)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return find_duplicates(load_table(spark, data_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = load_documents(spark, data_dir)
    return plan_mix(docs, training_mix(docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ``URL_RULES`` allow or block each page, directly or through an alias."""
    return judge_pages(
        load_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled.

    The documents labelled as good define the target distribution.
    """
    labels = load_table(spark, data_dir, "labels")
    return resample_by_quality(load_documents(spark, data_dir), labels)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on 6/7 of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(
        load_documents(spark, data_dir), TokenizerFile.load(), held_out
    )


def training_mix(docs: DataFrame) -> MixConfig:
    """Configure a mix of 1.5x the corpus, with up to two epochs and round-robin weights 3, 1, 2."""
    return MixConfig(
        assign_cyclic_weights(docs, (3, 1, 2)),
        lexical_diversity(),
        share=1.5,
        max_epochs=2,
    )
