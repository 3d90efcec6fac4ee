"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last return rows of ``docs`` with the schema unchanged. See ``strandloom.llm.documents``
for the handling of nulls, empty and long texts, duplicate rows, extra columns and empty tables.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.jobs.command import Arguments, run_command
from strandloom.llm.exact_dedup import drop_duplicates
from strandloom.llm.importance import keep_quality
from strandloom.llm.jaccard_join import drop_near_duplicates
from strandloom.llm.mixing import mix_sources
from strandloom.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from strandloom.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, training_mix
from strandloom.llm.shingles import SimilarityConfig
from strandloom.llm.tables import load_table, repartition_small_scan
from strandloom.llm.tokenizing import TokenizerFile
from strandloom.sources.scratch import materialize, tidy


def quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents that resemble the high-quality examples in the ``labels`` table."""
    return keep_quality(
        repartition_small_scan(docs), load_table(spark, data_dir, "labels")
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest id."""
    return drop_duplicates(docs)


def ngram_jaccard_join(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(
        repartition_small_scan(docs), SimilarityConfig(width=5, threshold=0.8)
    )


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to match the training mix, emitting zero, one or two rows per document."""
    return mix_sources(repartition_small_scan(docs), training_mix(docs))


def best_fit_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids and position in a sequence."""
    chunks = chunk_documents(
        repartition_small_scan(docs),
        TokenizerFile.load(),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("ngram_jaccard_join", ngram_jaccard_join),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


@tidy
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    docs = load_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir)).df
    return docs


def write_sequences(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Run the pipeline, and write one row per training sequence to a new folder."""
    assemble_sequences(run(spark, data_dir)).write.parquet(output_path)


def main(argv: Sequence[str] | None = None) -> int:
    parser = Arguments(prog="corpus_pipeline", description=write_sequences.__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds the tables documents and labels"
    )
    parser.add_argument("output_path", help="the folder to write, which must not exist")
    return run_command(write_sequences, parser, argv)


if __name__ == "__main__":
    sys.exit(main())
