"""K-mers packed into 64-bit integers. Arguments are column names or SQL expressions.

``mode`` selects one of three key encodings:

``rolling``
    The index format. Starting from 0, each character updates ``v = 4 * v + code``, wrapping at 64
    bits. From the k-th character to the second-last, ``v`` is emitted as a key and then masked to
    its lowest ``4 * (k - 1)`` bits. Keys therefore grow from k characters to ``min(2k - 1, 32)``.
    N (code 4) carries into the preceding base, and unknown characters (code -1) borrow from it.
``exact``
    Every window of k bases, at two bits per base. Windows with non-ACGT characters are skipped.
``canonical``
    Like ``exact``, but uses the minimum of each window and its reverse complement, so keys are
    strand-independent.

For a given k, packed values sort in the lexicographic order of their bases.
"""

from typing import Literal, get_args

from pyspark.sql import Column
from pyspark.sql import functions as F

from strandloom.functions import packing
from strandloom.functions.sequences import NON_BASE_PATTERN, UNCODED_LETTER_PATTERN

Mode = Literal["rolling", "exact", "canonical"]

# Selects the low bit of every digit in a window except the first and last.
_INNER_DIGITS_MASK = sum(4**position for position in range(1, packing.MAX_DIGITS))
_LAST_DIGIT_MASK = 1


def check_k(k: int, mode: Mode) -> None:
    """Raise ``ValueError`` if ``mode`` is unsupported or ``k`` is out of range for it."""
    if mode not in get_args(Mode):
        raise ValueError(
            f"mode must be one of {', '.join(get_args(Mode))}, not {mode!r}"
        )
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if mode != "rolling" and k > packing.MAX_DIGITS:
        raise ValueError(
            f"{mode} k-mers hold at most {packing.MAX_DIGITS} bases, not {k}"
        )


def kmer_array(seq: str, k: int, mode: Mode) -> Column:
    """Return all k-mer keys in order, including duplicates; empty for a null or short sequence."""
    check_k(k, mode)
    if mode == "rolling":
        return F.expr(f"if(length({seq}) > {k}, {_rolling_keys(seq, k)}, array())")
    encode_run = _canonical_windows if mode == "canonical" else _forward_windows
    runs = f"regexp_extract_all({seq}, '[ACGTacgt]{{{k},}}', 0)"
    digit_runs = f"transform({runs}, run -> {packing.bases_to_digits('run')})"
    windows = f"flatten(transform({digit_runs}, digits -> {encode_run('digits', k)}))"
    return F.expr(f"coalesce({windows}, array())")


def pack_bases(bases: str) -> Column:
    """Pack up to 31 bases into a 64-bit integer; return 0 for an empty string."""
    return F.expr(f"bigint(conv(concat('0', {packing.bases_to_digits(bases)}), 4, 10))")


def decode_kmer(kmer: str, k: int | str) -> Column:
    """Decode a packed k-mer into a string of upper-case bases."""
    return F.expr(f"translate(lpad(conv({kmer}, 10, 4), {k}, '0'), '0123', 'ACGT')")


def reverse_complement_kmer(kmer: str, k: int) -> Column:
    """Return the packed reverse complement of a packed k-mer."""
    shifted_digits = (
        f"shiftleft(shiftright({kmer}, {2 * position}) & 3L, {2 * (k - 1 - position)})"
        for position in range(k)
    )
    return F.expr(f"({' | '.join(shifted_digits)}) ^ {packing.low_digits_mask(k)}")


def rolling_digits(seq: str) -> str:
    """Build SQL that maps each character to its code modulo 4."""
    return f"translate(regexp_replace({seq}, '{UNCODED_LETTER_PATTERN}', '3'), 'ACGTNacgtn', '0123001230')"


def rolling_carries(seq: str) -> str:
    """Build SQL for each character's carry into the preceding digit: 0 none, 1 carry, 2 borrow."""
    return f"translate(regexp_replace({seq}, '{UNCODED_LETTER_PATTERN}', '2'), 'ACGTNacgtn', '0000100001')"


def rolling_key(digits: str, carries: str, is_first: str, k: int) -> str:
    """Build SQL for a rolling key from the digit and carry windows that end at its position.

    The key is four times the masked value of all preceding characters, plus the last one's code.
    The sums stay within 63 bits and only the last shift wraps, avoiding overflow in ANSI mode.
    Most windows have no carries, in which case the key is just the masked digit window.
    """

    def net_carry(mask: int) -> str:
        return f"(({carries} & {mask}L) - (shiftright({carries}, 1) & {mask}L))"

    full_mask = packing.low_digits_mask(packing.MAX_DIGITS)
    rolling_mask = packing.low_digits_mask(min(2 * (k - 1), packing.MAX_DIGITS))
    prefix = f"(shiftrightunsigned({digits}, 2) + {net_carry(_INNER_DIGITS_MASK)})"
    masked_prefix = f"({prefix} & if({is_first}, {full_mask}, {rolling_mask}))"
    key_with_carries = f"shiftleft({masked_prefix} + {net_carry(_LAST_DIGIT_MASK)}, 2) | ({digits} & 3L)"
    return f"if({carries} = 0, {digits} & {packing.low_digits_mask(2 * k - 1)}, {key_with_carries})"


def _rolling_keys(seq: str, k: int) -> str:
    def windows(digits: str, width: int = packing.WORD_DIGITS) -> str:
        return packing.window_array(digits, k, f"length({seq}) - {k}", width)

    key = rolling_key("digits", "carries[i]", "i = 0", k)
    keys = f"transform({windows(rolling_digits(seq))}, (digits, i) -> {key})"
    with_carries = packing.bind("carries", windows(rolling_carries(seq)), keys)
    without_carries = windows(packing.bases_to_digits(seq), width=2 * k - 1)
    return f"if({seq} RLIKE '{NON_BASE_PATTERN}', {with_carries}, {without_carries})"


def _forward_windows(digits: str, k: int) -> str:
    return packing.window_array(digits, k, f"length({digits}) - {k - 1}", width=k)


def _canonical_windows(digits: str, k: int) -> str:
    reversed_windows = f"reverse({_forward_windows(f'reverse({digits})', k)})"
    canonical_kmer = f"least(ahead, back ^ {packing.low_digits_mask(k)})"
    return f"zip_with({_forward_windows(digits, k)}, {reversed_windows}, (ahead, back) -> {canonical_kmer})"
