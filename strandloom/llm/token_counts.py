"""Count tokens with a cache, so that no text is encoded twice for the same tokenizer."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.llm.documents import doc_key, text_or_empty
from strandloom.llm.tokenizing import TokenizerFile
from strandloom.llm.words import iter_blocks
from strandloom.operators.joins import lookup
from strandloom.sources.files import exists
from strandloom.sources.scratch import materialize, tidy
from strandloom.sources.tables import empty_table

_COUNT_SCHEMA = "digest BINARY, n_tokens BIGINT"


@tidy
def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_path: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, cached)`` for each row's normalised text.

    The cache is a Parquet table of SHA-256 digests and token counts, partitioned by tokenizer
    digest. Each distinct uncached text is encoded once and its count appended; ``cached`` is false
    for those rows. If there are no cache misses, no text is shuffled or encoded. Duplicate entries
    appended by concurrent runs are harmless. Null and empty texts have no tokens. See
    ``documents`` for other edge cases.
    """
    spark = docs.sparkSession
    partition_path = f"{cache_path}/tokenizer={tokenizer.digest}"
    cache = empty_table(spark, _COUNT_SCHEMA)
    if exists(spark, partition_path):
        cache = spark.read.schema(_COUNT_SCHEMA).parquet(partition_path)

    texts = docs.select(doc_key(), normalise(text_or_empty()).alias("text"))
    doc_digests = materialize(
        texts.select(
            "doc",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").cast("long").alias("n_bytes"),
        )
    )
    distinct_digests = doc_digests.df.groupBy("digest").agg(F.min("doc").alias("doc"))
    cached_counts = cache.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    cache_lookup = materialize(
        distinct_digests.join(cached_counts, "digest", "left"), hits=F.count("n_tokens")
    )
    counts = (
        cache_lookup.df.where("n_tokens IS NOT NULL")
        .drop("doc")
        .withColumn("cached", F.lit(True))
    )

    if cache_lookup.metrics["hits"] < cache_lookup.rows:
        # Join on one representative document per text so its duplicates do not skew that task.
        misses = texts.join(
            cache_lookup.df.where("n_tokens IS NULL"), "doc"
        ).dropDuplicates(["doc"])
        new_counts = materialize(
            _encoded(misses.select("digest", "text"), tokenizer)
        ).df
        new_counts.write.mode("append").parquet(partition_path)
        counts = counts.unionByName(new_counts.withColumn("cached", F.lit(False)))
    return lookup(doc_digests.df, counts, "digest").select(
        "doc.doc_id", "n_bytes", "n_tokens", "cached"
    )


def _encoded(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    get_encoder = tokenizer.shipped(texts.sparkSession)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            _, bounds = get_encoder().encode(block["text"])
            yield pa.record_batch(
                {"digest": block["digest"], "n_tokens": np.diff(bounds)}
            )

    return texts.mapInArrow(count_partition, _COUNT_SCHEMA)
