"""Train a model on the ``train`` fold, save it, score with the saved copy and evaluate on ``test``.

Each job overwrites the ``model``, ``predictions`` and ``report`` directories under its path.
"""

import logging

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame

from strandloom.operators import overlap_model, taxon_model
from strandloom.sources.scratch import materialize
from strandloom.sources.tables import replace_table

_log = logging.getLogger(__name__)


def classify_taxa(reads: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """Return ``(read_id, taxon, confidence)`` for each read; ``reads`` must have one row per id."""
    model = replace_table(
        taxon_model.train(reads, labels.where("fold = 'train'")), f"{path}/model"
    )
    predictions = replace_table(
        taxon_model.classify(reads, model), f"{path}/predictions"
    )
    _write_metrics_report(
        taxon_model.accuracy(predictions, labels.where("fold = 'test'")), path
    )
    return predictions


def classify_overlaps(pairs: DataFrame, path: str) -> DataFrame:
    """Return ``(pair_id, probability, predicted)`` for each pair with two non-null sequences."""
    valid_pairs = pairs.where("seq_a IS NOT NULL AND seq_b IS NOT NULL")
    examples = materialize(overlap_model.with_features(valid_pairs)).df
    model = overlap_model.train(examples.where("fold = 'train'"))
    if model is not None:
        model.write().overwrite().save(f"{path}/model")
        model = RandomForestClassificationModel.load(f"{path}/model")
    scored = overlap_model.score(examples, model).drop("features")
    predictions = replace_table(scored, f"{path}/predictions")
    _write_metrics_report(
        overlap_model.quality(predictions.where("fold = 'test'")), path
    )
    return predictions.select("pair_id", "probability", "predicted")


def _write_metrics_report(metrics: DataFrame, path: str) -> None:
    report = replace_table(metrics, f"{path}/report")
    _log.info("test fold of %s: %s", path, report.first().asDict())
