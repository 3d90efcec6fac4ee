"""Encode text with a published tokenizer file, producing the same token ids as its library."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from strandloom.llm import words

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Per-worker cache capacity, in fragments and in pooled token ids: 64 MiB in total.
_MEMO_SLOTS = 1 << 21
_MEMO_IDS = 1 << 23

_STRINGS_PER_CALL = 256
_FRAGMENTS_PER_STRING = 64


@dataclass(frozen=True)
class TokenizerFile:
    """A ``.json`` file for the tokenizers library or a ``.model`` file for sentencepiece."""

    library: str
    content: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "TokenizerFile":
        """Read a local tokenizer file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        if file.suffix not in _LIBRARIES:
            raise ValueError(f"expected a .json or .model tokenizer, not {file.name}")
        return cls(_LIBRARIES[file.suffix], file.read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 digest of the file content and the name and version of its library."""
        release = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(release + self.content).hexdigest()

    def shipped(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast the tokenizer and return a function that gets the current worker's encoder.

        Executors do not need a local copy of the file.
        """
        broadcast = spark.sparkContext.broadcast({"file": (self.library, self.content)})

        def get_encoder() -> Encoder:
            # Workers reuse a broadcast value across tasks, so cache the encoder in it.
            if "encoder" not in broadcast.value:
                # Each task has one core, so the library's own threads would only add contention.
                os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
                broadcast.value["encoder"] = Encoder(*broadcast.value["file"])
            return broadcast.value["encoder"]

        return get_encoder


class Encoder:
    """Encodes whole texts, without added special tokens, truncation or padding.

    A byte-level tokenizer never merges across the end of a word, so texts are split into fragments
    at those boundaries. Each worker caches encoded fragments by 64-bit hash and passes only cache
    misses to the library. Other tokenizers receive each text unsplit.
    """

    def __init__(self, library: str, content: bytes):
        self._token_sizes = None
        if library == "tokenizers":
            config = json.loads(content)
            self._token_sizes = _token_sizes(config)
            self._specials = [
                token["content"].encode() for token in config["added_tokens"]
            ]
            self._model = Tokenizer.from_buffer(content)
            self._model.no_truncation()
            self._model.no_padding()
            self.n_ids = self._model.get_vocab_size()
        else:
            self._model = SentencePieceProcessor(model_proto=content)
            self.n_ids = self._model.vocab_size()
        self._forget(_MEMO_IDS)

    def encode(
        self, texts: pa.Array, lower: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = words.raw_bytes(texts, lower)
        if self._token_sizes is None:
            return self._by_library(data, offsets)
        split_mask = _safe_split_mask(data, self._specials)
        split_mask[offsets] = True
        split_points = np.flatnonzero(split_mask)
        pool_offsets, lengths = self._recall(data, split_points[:-1], split_points[1:])
        bounds = words.lengths_to_bounds(lengths)[
            np.searchsorted(split_points, offsets)
        ]
        return self._pool[words.concat_ranges(pool_offsets, lengths)], bounds

    def _recall(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each fragment's offset and length in the id pool, encoding and caching misses."""
        if self._used + len(data) > len(self._pool):
            self._forget(max(_MEMO_IDS, len(data)))
        keys = words.span_hashes(data, starts, ends).view(np.int64)
        slots = keys & (_MEMO_SLOTS - 1)
        entries = self._entries.take(slots, axis=0)
        misses = np.flatnonzero(self._keys[slots] != keys)
        _, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        new_idx = misses[first_idx]
        ids, bounds = self._in_bulk(
            data, starts[new_idx], ends[new_idx] - starts[new_idx]
        )
        new_entries = np.column_stack([self._used + bounds[:-1], np.diff(bounds)])
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        self._keys[slots[new_idx]], self._entries[slots[new_idx]] = (
            keys[new_idx],
            new_entries,
        )
        entries[misses] = new_entries[inverse]
        return entries.T

    def _forget(self, capacity: int) -> None:
        self._keys = np.zeros(_MEMO_SLOTS, np.int64)
        self._entries = np.zeros((_MEMO_SLOTS, 2), np.int32)
        self._pool, self._used = np.empty(capacity, np.uint32), 0

    def _in_bulk(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode fragments, concatenating them where safe to reduce per-string overhead."""
        joined = data[words.concat_ranges(starts, sizes)]
        bounds = words.lengths_to_bounds(sizes)
        is_string_start = ~_safe_split_mask(joined, self._specials)[bounds]
        is_string_start[::_FRAGMENTS_PER_STRING] = is_string_start[-1] = True
        ids, _ = self._by_library(joined, bounds[is_string_start])
        return ids, np.searchsorted(
            words.lengths_to_bounds(self._token_sizes[ids]), bounds
        )

    def _by_library(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        content = data.tobytes()
        strings = [
            content[start:end].decode() for start, end in pairwise(offsets.tolist())
        ]
        id_lists = []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL]
            if isinstance(self._model, Tokenizer):
                encodings = self._model.encode_batch_fast(
                    batch, add_special_tokens=False
                )
                id_lists += [encoding.ids for encoding in encodings]
            else:
                id_lists += self._model.encode(batch, num_threads=1)
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        return ids, words.lengths_to_bounds(list(map(len, id_lists)))


def _token_sizes(config: dict) -> np.ndarray | None:
    """Return token byte lengths by id, or None if fragments cannot be encoded independently."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_splittable = (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )
    if not is_splittable:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _safe_split_mask(data: np.ndarray, special_tokens: list[bytes]) -> np.ndarray:
    """Return a mask of the byte offsets, from 0 through ``len(data)``, that no token can span.

    A split is safe between a word and following whitespace, between an ASCII letter and a following
    ASCII non-letter, and between a single newline and a following word, except in a special token.
    """
    padded = np.pad(data, (4, 1))
    # Non-ASCII whitespace has UTF-8 lead byte C2 (two bytes long) or E1 to E3 (three bytes long).
    non_space = padded > 0x20
    two_byte_lead = padded == 0xC2
    three_byte_lead = padded - np.uint8(0xE1) < 3
    is_letter = (padded | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    after_word = non_space[2:-1] & ~two_byte_lead[1:-2] & ~three_byte_lead[:-3]
    after_newline = after_word[:-1] & (padded[3:-1] == ord("\n"))
    is_safe = after_word[1:] & words.is_space(padded[4:])
    is_safe |= is_letter[3:-1] & ~is_letter[4:] & (padded[4:] < 0x80)
    is_safe |= after_newline & (non_space & ~two_byte_lead & ~three_byte_lead)[4:]
    content = data.tobytes()
    for token in special_tokens:
        start = -1
        while (start := content.find(token, start + 1)) >= 0:
            is_safe[start + 1 : start + len(token)] = False
    return is_safe
