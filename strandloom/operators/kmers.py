"""Explode sequences into k-mer rows, without a shuffle and without leaving the JVM.

Every operator reads the column ``seq``, drops it, and passes all other columns through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.functions import kmers, packing
from strandloom.functions.kmers import Mode
from strandloom.functions.packing import (
    WORD_BITS,
    WORD_DIGITS,
    chunk_digits,
    bases_to_digits,
    pack_words,
)
from strandloom.functions.sequences import NON_BASE_PATTERN
from strandloom.settings import CANONICAL_K, INDEX_K

NO_KMER = -1


def read_keys(reads: DataFrame, k: int = INDEX_K, mode: Mode = "rolling") -> DataFrame:
    """Explode each input row into one row per distinct key, in ``kmer``."""
    keyed = reads.withColumn(
        "kmer", F.array_distinct(kmers.kmer_array("seq", k, mode))
    ).drop("seq")
    # With a plain explode, the optimizer infers a filter that would recompute the array.
    return keyed.withColumn("kmer", F.explode_outer("kmer")).where("kmer IS NOT NULL")


def key_occurrences(reads: DataFrame, k: int = INDEX_K) -> DataFrame:
    """Return every rolling key in ``kmer``, with the number of characters consumed in ``pos``."""
    kmers.check_k(k, "rolling")
    carries = pack_words(chunk_digits(kmers.rolling_carries("seq"), k))
    df = explode_windows(
        reads,
        last_pos=f"length(seq) - {k} - 1",
        digits=pack_words(chunk_digits(kmers.rolling_digits("seq"), k)),
        carries=f"if(seq RLIKE '{NON_BASE_PATTERN}', {carries}, NULL)",
    )
    windows = df.withColumns(
        {name: F.expr(window_sql(name)) for name in ("digits", "carries")}
    )
    key = kmers.rolling_key("digits", "carries", "pos = 0", k)
    return windows.selectExpr(
        *_passthrough_columns(reads), f"pos + {k} AS pos", f"{key} AS kmer"
    )


def kmer_windows(
    reads: DataFrame, k: int, marks: Column | None = None, keep_all: bool = False
) -> DataFrame:
    """Return every k-base window packed in ``kmer``, with its reverse complement in ``mirror``.

    ``pos`` is the window's 0-based start, and ``last_pos`` that of the sequence's last window.
    Windows with a non-ACGT character are dropped, or set to ``NO_KMER`` if ``keep_all`` is true.
    ``marks`` is a mask string with one 0 or 1 per character; it adds a ``marked`` column that is
    true if the window covers a 1.
    """
    kmers.check_k(k, "exact")
    bases = f"if(irregular, regexp_replace(seq, '{NON_BASE_PATTERN}', 'A'), seq)"
    invalid = f"translate(regexp_replace(seq, '{NON_BASE_PATTERN}', '1'), 'ACGTacgt', '00000000')"
    prepared = reads.selectExpr(
        "*", f"seq RLIKE '{NON_BASE_PATTERN}' AS irregular"
    ).withColumns(
        {
            "pieces": F.expr(chunk_digits(bases_to_digits(bases), k)),
            "marks": F.lit(marks).cast("string"),
        }
    )
    windows = explode_windows(
        prepared,
        last_pos=f"length(seq) - {k}",
        ahead=pack_words("pieces"),
        back=pack_words("pieces", turned=True),
        holes=f"if(irregular, {pack_words(chunk_digits(invalid, k))}, NULL)",
        marks=pack_words(chunk_digits("marks", k)),
    )
    is_valid = f"{window_sql('holes', k)} = 0"
    kmer = window_sql("ahead", k)
    if keep_all:
        kmer = f"if({is_valid}, {kmer}, {NO_KMER})"
    else:
        windows = windows.where(is_valid)
    return windows.selectExpr(
        *_passthrough_columns(reads),
        "pos",
        "last_pos",
        f"{kmer} AS kmer",
        f"{packing.reverse_complement_window('back_earlier', 'back_later', 'bits', k)} AS mirror",
        *([] if marks is None else [f"{window_sql('marks', k)} != 0 AS marked"]),
    )


def canonical_windows(
    reads: DataFrame,
    k: int = CANONICAL_K,
    marks: Column | None = None,
    keep_all: bool = False,
) -> DataFrame:
    """Like ``kmer_windows``, but ``kmer`` is canonical: the smaller of the two strands.

    ``forward`` is true if the canonical k-mer is on the read's own strand.
    """
    canonical = {"forward": F.expr("kmer <= mirror"), "kmer": F.least("kmer", "mirror")}
    return kmer_windows(reads, k, marks, keep_all).withColumns(canonical).drop("mirror")


def explode_windows(reads: DataFrame, last_pos: str, **packed: str) -> DataFrame:
    """Repeat each row for every ``pos`` from 0 to ``last_pos``, for use with ``window_sql``.

    ``packed`` maps names to SQL for arrays of packed words; a null array is treated as zeros. Only
    these arrays use interpreted evaluation, once per sequence. Generated code then iterates over
    their words, and over the windows of each word.
    """
    columns = {
        name: F.expr(value) for name, value in {"last_pos": last_pos, **packed}.items()
    }
    word_pairs = [
        f"coalesce(get({name}, {index}), 0L) AS {name}_{suffix}"
        for name in packed
        for suffix, index in (("earlier", "word_no"), ("later", "word_no + 1"))
    ]
    word_starts = f"sequence(0, last_pos, {WORD_DIGITS})"
    positions = f"sequence(word_pos, least(word_pos + {WORD_DIGITS - 1}, last_pos), 1)"
    return (
        reads.where(f"{last_pos} >= 0")
        .withColumns(columns)
        .selectExpr("*", f"posexplode({word_starts}) AS (word_no, word_pos)")
        .selectExpr(*_passthrough_columns(reads), "last_pos", "word_pos", *word_pairs)
        .selectExpr("*", f"explode({positions}) AS pos")
        .selectExpr("*", f"shiftleft(pos, 1) & {WORD_BITS - 1} AS bits")
    )


def window_sql(array_name: str, width: int = WORD_DIGITS) -> str:
    """Return SQL for the window at ``pos`` in one of the arrays passed to ``explode_windows``."""
    return packing.window(f"{array_name}_earlier", f"{array_name}_later", "bits", width)


def _passthrough_columns(reads: DataFrame) -> list[str]:
    return [f"`{name}`" for name in reads.columns if name != "seq"]
