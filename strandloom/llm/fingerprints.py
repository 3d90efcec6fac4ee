"""Order MinHash fingerprints, which follow edit distance. Only built-in functions run.

After Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). The k-mers of a
text are numbered by occurrence, so that repeats count. For each of several hash orders, the few
lowest are put back in the order of the text and hashed as a tuple. Texts agree in a slot only if
they share those k-mers and have them in the same order.

The hash orders are rotations of one hash, so one sort serves all slots. A k-mer is one long, with
its hash in the high half and its position in the low half.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.llm.documents import WORD_PATTERN, text_or_empty

_SLOT_DIGITS = 8
_LOW_32_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """``n_slots`` tuples of ``tuple_size`` k-mers, each of ``k`` tokens that match ``token``.

    Tokens are words by default; ``token="(?s)."`` makes them characters.
    """

    k: int = 3
    tuple_size: int = 2
    n_slots: int = 64
    token: str = WORD_PATTERN


DEFAULT_SCHEME = OrderMinHash()


def fingerprint_documents(
    docs: DataFrame, scheme: OrderMinHash = DEFAULT_SCHEME
) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, without a shuffle. Odd rows follow ``documents``."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return with_fingerprint(texts, "text", "fingerprint", scheme).drop("text")


def with_fingerprint(
    rows: DataFrame, text: str, output: str, scheme: OrderMinHash = DEFAULT_SCHEME
) -> DataFrame:
    """Set the column ``output`` to the fingerprint of ``text``, eight hex digits to a slot.

    A text with fewer than k tokens is one k-mer. Null texts and those without tokens all have the
    same fingerprint.
    """
    # Each step is a column of its own, because a lambda would compute an expression per element.
    padding = "_" * max(map(len, [output, *rows.columns]))
    steps = [padding + name for name in ("tokens", "kmers", "strides", "numbered")]
    tokens, kmers, strides, numbered = map(F.col, steps)
    values = (
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(scheme.token), 0),
        _sorted_kmers(tokens, scheme.k),
        _search_strides(F.size(kmers)),
        _hash_with_occurrence_index(kmers, strides),
    )
    for name, value in zip(steps, values, strict=True):
        rows = rows.withColumn(name, value)
    return rows.withColumn(output, _signature(numbered, strides, scheme)).drop(*steps)


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """The share of slots in which two fingerprints of the same scheme agree, from 0 to 1."""
    starts = F.sequence(F.lit(1), F.octet_length(first), F.lit(_SLOT_DIGITS))

    def agree(start: Column) -> Column:
        own, other = (
            F.substring(x.cast("binary"), start, _SLOT_DIGITS) for x in (first, second)
        )
        return own == other

    return F.size(F.filter(starts, agree)) / F.size(starts)


def _sorted_kmers(tokens: Column, k: int) -> Column:
    """Equal k-mers end up side by side, in the order in which they occur."""

    def kmer(start: Column) -> Column:
        return _pack_hash_and_position(
            F.xxhash64(*(F.get(tokens, start + shift) for shift in range(k))), start
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - k, F.lit(0)))
    return F.sort_array(F.transform(starts, kmer))


def _hash_with_occurrence_index(kmers: Column, strides: Column) -> Column:
    """Hash each k-mer anew with the number of its earlier occurrences, and sort by that."""

    def renamed(kmer: Column, index: Column) -> Column:
        lowest = kmer.bitwiseAND(~_LOW_32_MASK)
        is_repeat = F.get(kmers, index - 1) >= lowest
        earlier = F.when(
            is_repeat, index - _lower_bound(kmers, lowest, strides)
        ).otherwise(0)
        return _pack_hash_and_position(
            F.xxhash64(lowest.bitwiseOR(earlier)), kmer.bitwiseAND(_LOW_32_MASK)
        )

    return F.sort_array(F.transform(kmers, renamed))


def _signature(numbered: Column, strides: Column, scheme: OrderMinHash) -> Column:
    size = F.size(numbered)

    def position_first(index: Column) -> Column:
        kmer = numbered[index % size]
        return F.shiftleft(kmer, 32).bitwiseOR(F.shiftrightunsigned(kmer, 32))

    def slot(first: Column) -> Column:
        chosen = F.sequence(first, first + F.least(size, F.lit(scheme.tuple_size)) - 1)
        in_text_order = F.sort_array(F.transform(chosen, position_first))
        digest = F.xxhash64(
            F.transform(in_text_order, lambda kmer: kmer.bitwiseAND(_LOW_32_MASK))
        )
        return F.lpad(F.hex(digest.bitwiseAND(_LOW_32_MASK)), _SLOT_DIGITS, "0")

    origins = [
        (turn << 32) // scheme.n_slots - (1 << 31) << 32
        for turn in range(scheme.n_slots)
    ]
    firsts = F.transform(
        F.lit(origins), lambda origin: _lower_bound(numbered, origin, strides)
    )
    return F.lower(F.array_join(F.transform(firsts, slot), ""))


def _pack_hash_and_position(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(~_LOW_32_MASK).bitwiseOR(position)


def _search_strides(size: Column) -> Column:
    """The powers of two up to ``size``, descending."""
    exponents = F.sequence(F.length(F.bin(size)) - 1, F.lit(0), F.lit(-1))
    return F.transform(
        exponents, lambda exponent: F.pow(F.lit(2), exponent).cast("int")
    )


def _lower_bound(ascending: Column, bound: Column, strides: Column) -> Column:
    """Binary search."""

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(ascending, count + stride - 1) < bound, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
