"""Train a causal self-attention model on a corpus, and score documents with it.

Each epoch is one pass over the training tokens, split into phases. In a phase, each task trains a
local copy of the model on its partition, and Spark averages the updates, weighted by token count
(federated averaging; McMahan et al., "Communication-efficient learning of deep networks from
decentralized data", 2017). Only the model is broadcast and collected, and its size depends on the
tokenizer rather than the corpus.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.llm import words
from strandloom.llm.attention import AttentionModel, Trainer
from strandloom.llm.documents import DOC_FIELD, select_keyed_texts
from strandloom.llm.tokenizing import Encoder, TokenizerFile
from strandloom.llm.unigrams import unigram_scores
from strandloom.sources.scratch import Stored, materialize, task_count

# Shuffle buffer size in bytes of token ids. Batches are sampled from it to mix many documents.
_SHUFFLE_BYTES = 1 << 21

# Bytes of token ids per counting task. Each task emits a row per id, however small its input.
_COUNT_BYTES = 1 << 27

# Tokens per scoring batch. Does not affect the scores.
_SCORING_TOKENS = 8_000


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    ``width`` is the embedding dimension, and a context window has ``2 * stride`` tokens.
    """

    width: int = 8
    stride: int = 16
    n_classes: int = 16
    phases: int = 3
    epochs: int = 1
    learning_rate: float = 0.3
    batch_tokens: int = 4096
    seed: int = 0


DEFAULT_TRAINING = TrainingConfig()


def score_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    held_out: Column,
    training: TrainingConfig = DEFAULT_TRAINING,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows, ignoring ASCII case.

    Returns ``doc_id``, the columns of ``unigram_scores``, ``score`` and ``n_subwords``. The score
    is the model's log10 probability of the text's subwords and the end-of-text token, so an empty
    text is scored on that token alone. Rows with a null ``held_out`` are used for training. With no
    training rows, all subwords are equally likely. See ``documents`` for other edge cases.
    """
    texts = select_keyed_texts(
        docs, F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    vocab_size = Encoder(tokenizer.library, tokenizer.content).n_ids
    encoded = materialize(_encoded(texts, tokenizer))
    model = _train_model(encoded.where("NOT held_out"), vocab_size, training)
    scored = _score_encoded_texts(encoded.df, model)
    scores = materialize(scored.dropDuplicates(["doc"]))
    encoded.discard()
    combined_scores = unigram_scores(texts).join(scores.join_side(), "doc")
    return combined_scores.select("doc.doc_id", "*").drop("doc")


def _encoded(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Tokenize to ``(doc, held_out, ids)``, using the smallest dtype that fits the vocabulary."""
    get_encoder = tokenizer.shipped(texts.sparkSession)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.iter_blocks(batches):
            ids, offsets = get_encoder().encode(block["text"], lower=True)
            downcast_ids = ids.astype(np.min_scalar_type(get_encoder().n_ids))
            packed_ids = words.from_bytes(downcast_ids, offsets, pa.binary())
            yield block.select(["doc", "held_out"]).append_column("ids", packed_ids)

    return texts.mapInArrow(
        encode_partition, f"{DOC_FIELD}, held_out BOOLEAN, ids BINARY"
    )


def _unpack_token_ids(
    block: pa.RecordBatch, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = words.raw_bytes(block["ids"])
    dtype = np.min_scalar_type(vocab_size)
    return data.view(dtype), byte_offsets // dtype.itemsize


def _train_model(
    train_data: Stored, vocab_size: int, training: TrainingConfig
) -> AttentionModel:
    encoded = train_data.df
    counts = _count_token_ids(
        encoded.coalesce(task_count(encoded, train_data.bytes, _COUNT_BYTES)),
        vocab_size,
    )
    model = AttentionModel.untrained(
        counts, training.width, training.stride, training.n_classes, training.seed
    )
    phase = F.pmod(F.xxhash64("doc"), F.lit(training.phases))
    for step in range(training.epochs * training.phases):
        model = _train_phase(
            model, encoded.where(phase == step % training.phases), training
        )
    return model


def _count_token_ids(encoded: DataFrame, vocab_size: int) -> np.ndarray:
    """Return the frequency of each token id, with the end-of-text count as the last element."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1)
        for block in words.iter_blocks(batches, "ids"):
            ids = _unpack_token_ids(block, vocab_size)[0]
            counts += np.append(np.bincount(ids, minlength=vocab_size), block.num_rows)
        yield _to_sparse_batch(counts)

    return _sum_task_vectors(encoded, count_partition, vocab_size + 1)


def _train_phase(
    model: AttentionModel, encoded: DataFrame, training: TrainingConfig
) -> AttentionModel:
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(vars(model))
    vocab_size = len(model.rank_of_id) - 1
    max_batch_size = training.batch_tokens // training.stride
    learning_rate = training.learning_rate
    seed = training.seed

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_model = AttentionModel(**broadcast_model.value)
        trainer = Trainer(initial_model, learning_rate, max_batch_size, seed)
        n_tokens = 0
        for block in words.iter_blocks(batches, "ids", _SHUFFLE_BYTES):
            ids, offsets = _unpack_token_ids(block, vocab_size)
            trainer.learn(initial_model.windows(ids, offsets))
            n_tokens += len(ids) + block.num_rows
        weight_delta = trainer.model.flat_weights() - initial_model.flat_weights()
        yield _to_sparse_batch(np.append(weight_delta, 1.0) * n_tokens)

    weights = model.flat_weights()
    totals = _sum_task_vectors(encoded, train_partition, len(weights) + 1)
    broadcast_model.destroy()
    return model.with_weights(weights + totals[:-1] / max(totals[-1], 1))


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch({"place": indices, "value": vector[indices]})


def _sum_task_vectors(
    encoded: DataFrame, partition_fn: Callable, size: int
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's token ids and sum the resulting sparse vectors."""
    partial_vectors = encoded.select("ids").mapInArrow(
        partition_fn, "place BIGINT, value DOUBLE"
    )
    indices, values = partial_vectors.groupBy("place").sum("value").toArrow().columns
    return np.bincount(indices.to_numpy(), values.to_numpy(), size)


def _score_encoded_texts(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(vars(model))
    vocab_size = len(model.rank_of_id) - 1
    batch_size = max(_SCORING_TOKENS // model.stride, 1)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = AttentionModel(**broadcast_model.value)
        ones = np.ones(local_model.stride)
        for block in words.iter_blocks(batches, "ids"):
            ids, offsets = _unpack_token_ids(block, vocab_size)
            windows = local_model.windows(ids, offsets)
            log_probs = [
                local_model.log_probabilities(batch) @ ones
                for batch in windows.split(batch_size)
            ]
            scores = np.bincount(windows.text, np.concatenate(log_probs)) / np.log(10)
            n_subwords = np.diff(offsets) + 1
            yield pa.record_batch(
                {"doc": block["doc"], "score": scores, "n_subwords": n_subwords}
            )

    schema = f"{DOC_FIELD}, score DOUBLE, n_subwords BIGINT"
    return encoded.select("doc", "ids").mapInArrow(score_partition, schema)
