"""Mix sources to target weights. Only built-in functions run.

A source is first taken whole as many times as fit its target. The rest is a weighted sample without
replacement (Efraimidis and Spirakis, 2006): each document draws an exponential key, divided by its
quality, and documents are taken in the order of their keys until the sizes add up to the target.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.llm.documents import doc_key, row_struct, text_or_empty, split_words
from strandloom.llm.draws import exponential
from strandloom.operators.joins import lookup
from strandloom.operators.ordering import with_running_totals
from strandloom.sources.scratch import materialize, tidy


@dataclass(frozen=True)
class MixConfig:
    """What to make of a corpus.

    The mix has ``share`` times the words of the corpus, split by ``weights``, a table of
    ``(source, weight)``. No source gives more than ``max_epochs`` times its words; what it cannot
    give is shared among the others by weight. A source without a positive weight gives nothing.
    ``quality`` is an expression over the documents; where it is null or not positive, the document
    is sampled last.
    """

    weights: DataFrame
    quality: Column
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


@tidy
def plan_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, copies, source)`` of every row, in words.

    A document is taken whole and with all rows that repeat it in its source, so a source misses its
    target by at most half of one. The null source is a source like any other. A text without words
    takes part in whole epochs but adds nothing. Reruns agree. Other odd rows follow ``documents``.
    """
    drawn = materialize(_with_sampling_keys(docs, mix)).df
    return drawn.join(_compute_copy_counts(drawn, mix), ["origin", "doc"]).selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "origin.source",
    )


@tidy
def mix_sources(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Every row, with all its columns, as many times as ``plan_mix`` takes it."""
    taken = _compute_copy_counts(_with_sampling_keys(docs, mix), mix).where(
        "copies > 0"
    )
    rows = docs.select(_source_join_key(), doc_key(), row_struct()).join(
        taken, ["origin", "doc"]
    )
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``(source, weight)``: the weights of ``cycle`` in turn, by code point and with null last."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    ranked = with_running_totals(
        materialize(sources).df, [], ["unnamed", "source"], rank=F.lit(1)
    )
    turn = (F.col("rank") % len(cycle)).cast("int")
    return ranked.select("source", F.get(F.lit(list(cycle)), turn).alias("weight"))


def lexical_diversity() -> Column:
    """A quality in (0, 1] that is low for repetitive text and depends little on its length."""
    words = split_words(text_or_empty())
    return F.log(F.size(F.array_distinct(words)) + 2) / F.log(F.size(words) + 2)


def _source_join_key() -> Column:
    """Inside a struct, the null source joins like any other."""
    return F.struct("source").alias("origin")


def _with_sampling_keys(docs: DataFrame, mix: MixConfig) -> DataFrame:
    measured = docs.select(
        doc_key(),
        _source_join_key(),
        F.size(split_words(text_or_empty())).cast("long").alias("size"),
        F.nanvl(mix.quality.cast("double"), F.lit(0.0)).alias("quality"),
    )
    key = F.when(
        F.col("quality") > 0, exponential("doc", "mix", mix.seed) / F.col("quality")
    )
    return measured.withColumn("key", key.otherwise(float("inf")))


def _compute_copy_counts(drawn: DataFrame, mix: MixConfig) -> DataFrame:
    """``(origin, doc, source_size, target, copies)``, stored."""
    by_document = drawn.groupBy("origin", "doc")
    units = materialize(
        by_document.agg(F.sum("size").alias("size"), F.min("key").alias("key"))
    ).df
    ordered = with_running_totals(
        units, ["origin"], ["key", "doc"], words_before=F.col("size")
    )
    epochs = F.floor(F.zeroifnull(F.try_divide("target", "source_size")))
    rest = F.col("target") - epochs * F.col("source_size")
    sampled = F.col("words_before") + F.col("size") / 2 < rest
    copies = (epochs + sampled.cast("long")).alias("copies")
    planned = lookup(
        ordered, _compute_source_targets(units, mix), "origin", hot_in=units
    )
    return materialize(
        planned.select("origin", "doc", "source_size", "target", copies)
    ).df


def _compute_source_targets(drawn: DataFrame, mix: MixConfig) -> DataFrame:
    """``(origin, source_size, target)``: a common level times the weight, or else the source's cap.

    Sources reach their caps in the order of cap over weight. Supposing the first few capped gives
    a level for the others, and the highest such level is the one that spends the budget.
    """
    weights = mix.weights.where("weight > 0").groupBy(_source_join_key())
    sizes = drawn.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sizes.join(
            weights.agg(F.max("weight").cast("double").alias("weight")),
            "origin",
            "left",
        ),
        words=F.zeroifnull(F.sum("source_size")),
        weight=F.zeroifnull(F.sum("weight")),
    )
    cap = F.col("source_size") * mix.max_epochs
    weight = F.col("weight")
    weighted = sources.df.where("weight > 0").withColumn("full_at", cap / weight)
    filling = with_running_totals(
        weighted, [], ["full_at"], capped_words=cap, capped_weight=weight
    )
    levels = F.try_divide(
        mix.share * sources.metrics["words"] - F.col("capped_words"),
        sources.metrics["weight"] - F.col("capped_weight"),
    )
    level = filling.agg(F.max(levels)).first()[0] or 0.0
    target = F.least(cap, level * F.zeroifnull(weight))
    return sources.df.select("origin", "source_size", target.alias("target"))
