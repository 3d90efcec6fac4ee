"""A random forest that separates true overlaps from pairs that only share a repeat or gene family.

Pairs have the columns ``seq_a`` and ``seq_b``; training pairs also have the label ``same_locus``.
"""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions import alignment
from strandloom.functions.cost_tables import EQUAL, ONLY_A, ONLY_B, UNEQUAL
from strandloom.functions.sequences import ascii_upper

# Score, length and error rates of the best overlap, plus the similarity of the full sequences.
_FEATURES = (
    "score",
    "score / shorter",
    "span / shorter",
    "(span - equal) / greatest(span, 1)",
    "unequal / greatest(span, 1)",
    "gaps / greatest(span, 1)",
    "(unequal + gaps) / greatest(span, 1)",
    "(unequal + gaps + 1) / (span + 10)",
    "distance / longer",
    "shorter / longer",
)

# Declare both classes so that single-class training data still produces a binary model.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def with_features(pairs: DataFrame) -> DataFrame:
    """Replace the sequences with ``features`` describing their best case-insensitive overlap."""
    overlap_length = "least(overlap.end_a, overlap.end_b)"
    edit_ops = alignment.without_overhangs(
        alignment.global_alignment("part_a", "part_b")["kinds"]
    )
    aligned = (
        pairs.withColumns({name: ascii_upper(name) for name in ("seq_a", "seq_b")})
        .withColumn("overlap", alignment.best_overlap("seq_a", "seq_b"))
        .withColumn(
            "part_a", F.expr(f"right(left(seq_a, overlap.end_a), {overlap_length})")
        )
        .withColumn(
            "part_b", F.expr(f"right(left(seq_b, overlap.end_b), {overlap_length})")
        )
        .withColumn("kinds", edit_ops)
    )
    metrics = {
        "score": F.col("overlap.score"),
        "span": F.length("kinds"),
        "equal": alignment.count_kind("kinds", EQUAL),
        "unequal": alignment.count_kind("kinds", UNEQUAL),
        "gaps": F.regexp_count("kinds", F.lit(f"[{ONLY_A}{ONLY_B}]+")),
        "distance": F.levenshtein("seq_a", "seq_b"),
        "shorter": F.expr("greatest(least(length(seq_a), length(seq_b)), 1)"),
        "longer": F.expr("greatest(length(seq_a), length(seq_b), 1)"),
    }
    features = F.array(*(F.expr(feature).cast("double") for feature in _FEATURES))
    passthrough_columns = pairs.drop("seq_a", "seq_b").columns
    return aligned.withColumns(metrics).select(
        *passthrough_columns, features.alias("features")
    )


def train(examples: DataFrame) -> RandomForestClassificationModel | None:
    """Fit a model on ``features`` and ``same_locus``, or return None if no row has a label."""
    labelled = examples.where("same_locus IS NOT NULL").select(
        array_to_vector("features").alias("vector"),
        F.col("same_locus")
        .cast("double")
        .alias("label", metadata=_BINARY_LABEL_METADATA),
    )
    if labelled.isEmpty():
        return None
    classifier = RandomForestClassifier(
        featuresCol="vector",
        probabilityCol="chances",
        numTrees=40,
        maxDepth=6,
        minInstancesPerNode=3,
        seed=1,
    )
    return classifier.fit(labelled)


def score(
    examples: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Add ``probability`` and ``predicted``. Without a model, the probability is 0.5."""
    if model is None:
        scored = examples.withColumn("probability", F.lit(0.5))
    else:
        predictions = model.transform(
            examples.withColumn("vector", array_to_vector("features"))
        )
        probability = vector_to_array("chances")[1].alias("probability")
        scored = predictions.select(*examples.columns, probability)
    return scored.withColumn("predicted", F.col("probability") >= 0.5)


def quality(scored: DataFrame) -> DataFrame:
    """Return one row with ``n_tested``, accuracy, precision and recall for the labelled pairs."""
    true_positives = "count_if(predicted AND same_locus)"
    return scored.where("same_locus IS NOT NULL").selectExpr(
        "count(*) AS n_tested",
        "avg(int(predicted = same_locus)) AS accuracy",
        f"try_divide({true_positives}, count_if(predicted)) AS precision",
        f"try_divide({true_positives}, count_if(same_locus)) AS recall",
    )
