"""Expressions over sequence strings. Arguments are column names or SQL expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters ordered by code, 0 to 4; any other character is encoded as -1.
CODED_LETTERS = "ACGTN"
BASES = "ACGT"

NON_BASE_PATTERN = "[^ACGTacgt]"
UNCODED_LETTER_PATTERN = "[^ACGTNacgtn]"

# Phred+33 encoding: each code point in a quality string is the base's score plus this offset.
QUALITY_OFFSET = 33


def base_code(letter: str) -> Column:
    """Encode one character, ignoring case: A 0, C 1, G 2, T 3, N 4, anything else -1."""
    position = f"instr('{CODED_LETTERS}{CODED_LETTERS.lower()}', {letter})"
    return F.expr(f"({position} - 1) % {len(CODED_LETTERS)}")


def characters(seq: str) -> Column:
    """Split a sequence into an array of code points; an empty sequence gives an empty array."""
    return F.expr(f"regexp_extract_all({seq}, '(?s).', 0)")


def ascii_upper(seq: str | Column) -> Column:
    """Upper-case a to z only; ``upper`` alone would change the length of text such as "ß"."""
    uppercased = F.translate(seq, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(F.octet_length(seq) == F.length(seq), F.upper(seq)).otherwise(
        uppercased
    )


def normalize_bases(seq: str) -> Column:
    """Convert a sequence to uppercase, replacing every non-ACGT character with N."""
    return F.expr(f"upper(regexp_replace({seq}, '{NON_BASE_PATTERN}', 'N'))")


def is_all_bases(seq: str) -> Column:
    """Check whether a sequence contains only A, C, G and T, ignoring case."""
    return F.expr(f"NOT ({seq} RLIKE '{NON_BASE_PATTERN}')")


def reverse_complement(seq: str) -> Column:
    """Return the reverse complement of an uppercase sequence."""
    return F.expr(f"translate(reverse({seq}), 'ACGT', 'TGCA')")


def orient_to_strand(seq: str, is_forward: Column) -> Column:
    """Return an uppercase sequence unchanged if ``is_forward``, else its reverse complement."""
    return F.when(is_forward, F.expr(seq)).otherwise(reverse_complement(seq))


def strand_sign(is_forward: Column) -> Column:
    """Return "+" for the forward strand, "-" for the reverse strand, or null if unknown."""
    return F.when(is_forward, "+").when(~is_forward, "-")


def low_quality_letters(min_quality: int) -> str:
    """Return the characters that encode a quality score below ``min_quality``."""
    return "".join(map(chr, range(QUALITY_OFFSET + min_quality)))


def low_quality_mask(quals: str, min_quality: int) -> Column:
    """Return a mask string with 1 for each base with quality below ``min_quality``, else 0."""
    low_quality_pattern = rf"[\x00-\x{{{QUALITY_OFFSET + min_quality - 1:x}}}]"
    masked_quals = F.regexp_replace(quals, low_quality_pattern, " ")
    return F.translate(F.regexp_replace(masked_quals, "[^ ]", "0"), " ", "1")


def apply_edits(seq: str, edits: str) -> Column:
    """Apply an array of non-overlapping edits in ascending order; a null array is a no-op.

    Each edit replaces ``size`` characters at the 0-based offset ``start`` with ``text``.
    """

    def edit_end(index: str) -> str:
        return f"coalesce(get({edits}, {index}).start + get({edits}, {index}).size, 0)"

    before_edit = (
        f"substr({seq}, {edit_end('i - 1')} + 1, edit.start - {edit_end('i - 1')})"
    )
    segments = (
        f"transform({edits}, (edit, i) -> concat(string({before_edit}), edit.text))"
    )
    suffix = f"substr({seq}, {edit_end(f'size({edits}) - 1')} + 1)"
    return F.expr(f"concat_ws('', {segments}, string({suffix}))")


def split_into_runs(positions: str, max_step: int = 1) -> Column:
    """Split an ascending array into ``(first, last)`` runs whose steps are at most ``max_step``."""
    is_run_start = f"coalesce(p - get({positions}, i - 1) > {max_step}, true)"
    is_run_end = f"coalesce(get({positions}, i + 1) - p > {max_step}, true)"
    return F.expr(f"""zip_with(
            filter({positions}, (p, i) -> {is_run_start}),
            filter({positions}, (p, i) -> {is_run_end}),
            (a, b) -> named_struct('first', a, 'last', b))""")
