"""SQL fragments that slide a 64-bit window over a string of base-4 digits.

The string is packed once into 32-digit words. The window at any position is then computed by
shifting two adjacent words, so the cost is linear in sequence length and no substring is allocated
per position::

    words     |  left_word: 32 digits  | right_word: 32 digits  |
    window    |-offset-|       32 digits        |

The per-window expressions use only bitwise operations. In ANSI mode every ``+`` or ``*`` becomes an
overflow-checked call, which makes generated code many times slower until it is JIT-compiled.
"""

WORD_DIGITS = 32
WORD_BITS = 2 * WORD_DIGITS

# Maximum number of digits for which a packed value is guaranteed to be non-negative.
MAX_DIGITS = WORD_DIGITS - 1


def bases_to_digits(bases: str) -> str:
    """Encode a string containing only A, C, G and T (case-insensitive) as digits 0 to 3."""
    return f"translate({bases}, 'ACGTacgt', '01230123')"


def low_digits_mask(num_digits: int) -> str:
    """Return a bitmask literal for the lowest ``num_digits`` digits of a window."""
    return f"{4**num_digits - 1}L" if num_digits <= MAX_DIGITS else "-1L"


def chunk_digits(digits: str, first_end: int) -> str:
    """Split digits into word-sized chunks, aligned so that window 0 ends at digit ``first_end``.

    Positions are 1-based. The input is zero-padded on both sides.
    """
    padded = (
        f"concat(repeat('0', {WORD_DIGITS - 1}), {digits}, repeat('0', {WORD_DIGITS}))"
    )
    return f"regexp_extract_all(substr({padded}, {first_end}), '.{{{WORD_DIGITS}}}', 0)"


def pack_words(chunks: str, turned: bool = False) -> str:
    """Pack each chunk from ``chunk_digits`` into a word, reversing its digits if ``turned``."""
    chunk = "reverse(piece)" if turned else "piece"
    return f"transform({chunks}, piece -> bigint(conv({chunk}, 4, -10)))"


def window(
    left_word: str, right_word: str, bit_offset: str, width: int = WORD_DIGITS
) -> str:
    """Extract the last ``width`` digits of the window at ``bit_offset`` in ``left_word``."""
    # Shifting by 64 bits is a no-op, so the right word is shifted in two steps.
    low_bits = f"shiftrightunsigned(shiftrightunsigned({right_word}, 1), {bit_offset} ^ {WORD_BITS - 1})"
    return f"((shiftleft({left_word}, {bit_offset}) | {low_bits}) & {low_digits_mask(width)})"


def reverse_complement_window(
    left_word: str, right_word: str, bit_offset: str, width: int
) -> str:
    """Return the reverse complement of ``window``, given its words packed with ``turned=True``."""
    high_bits = f"shiftleft(shiftleft({right_word}, 1), {bit_offset} ^ {WORD_BITS - 1})"
    reversed_window = f"(shiftrightunsigned({left_word}, {bit_offset}) | {high_bits})"
    return f"shiftrightunsigned(~{reversed_window}, {WORD_BITS - 2 * width})"


def window_array(
    digits: str, first_end: int, num_windows: str, width: int = WORD_DIGITS
) -> str:
    """Build an array of ``num_windows`` windows, the first ending at digit ``first_end``."""
    window_expr = window("earlier", "later", "bits", width)
    windows_per_word = f"""zip_with(
        slice(words, 1, size(words) - 1),
        slice(words, 2, size(words) - 1),
        (earlier, later) -> transform(sequence(0, {WORD_BITS - 2}, 2), bits -> {window_expr}))"""
    nested_windows = bind(
        "words", pack_words(chunk_digits(digits, first_end)), windows_per_word
    )
    return f"slice(flatten({nested_windows}), 1, {num_windows})"


def bind(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so that lambdas don't re-evaluate it per element."""
    return f"transform(array({value}), {name} -> {body})[0]"
