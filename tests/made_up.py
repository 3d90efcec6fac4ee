"""Small synthetic test tables with random DNA and all known edge cases.

The malformed lines and sequences are intentional. The data is also skewed: a third of the reads
are duplicates of one molecule in one sample, and one read is an endpoint of a third of the edges.
"""

import random
from datetime import UTC, datetime, timedelta
from itertools import count, cycle, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from strandloom.sources.tables import SCHEMAS
from tests.brute_force import reverse_complement

SMALLEST_ID, GREATEST_ID = -(2**63), 2**63 - 1
ADAPTER = "GATCGGTTCAGCATCCGTCTGAACTCCAGTCAC"
MIDNIGHT = datetime(2025, 3, 4, tzinfo=UTC)
_BEFORE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 5, UTC)

# Characters that encode to -1: homoglyphs, whitespace, the gap symbol, letters that expand or
# become ASCII on case conversion, and one outside the Basic Multilingual Plane.
INVALID_BASES = "XR0- \t\n\0\u0410\u00df\u0130\u017f\u212a\U0001f9ec"

MALFORMED_LINES = (
    "",
    "\t",
    "id\tsequence",
    "# a comment",
    "7",
    "7\t",
    "7\t\t",
    "7 ACGT",
    " 7\tACGT",
    "7 \tACGT",
    "7.0\tACGT",
    "+\tACGT",
    "\tACGT",
    "\u0667\tACGT",
    "\ufeff7\tACGT",
    "9223372036854775808\tACGT",
    "7\tACGT\r",
    "7\tACGT\n8\tACGT",
)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def random_dna(rng: random.Random, length: int, alphabet: str = "ACGT") -> str:
    return "".join(rng.choices(alphabet, k=length))


def with_letter(seq: str, place: int, letter: str) -> str:
    return seq[:place] + letter + seq[place + 1 :]


def with_substitution(seq: str, place: int) -> str:
    return with_letter(seq, place, reverse_complement(seq[place]))


def with_noise(rng: random.Random, seq: str, error_rate: float) -> str:
    """Return ``seq`` with each base substituted, duplicated or deleted with probability ``error_rate``."""
    return "".join(
        (
            rng.choice([reverse_complement(base), base * 2, ""])
            if rng.random() < error_rate
            else base
        )
        for base in seq
    )


def shotgun_reads(
    rng: random.Random, genome: str, max_length: int, step: int
) -> list[str]:
    """Simulate reads of up to ``max_length`` bases from either strand, one every ``step`` bases."""
    starts = range(0, len(genome) - max_length + 1, step)
    fragments = (
        genome[start : start + max_length - rng.randrange(max_length // 4)]
        for start in starts
    )
    return [
        reverse_complement(fragment) if rng.random() < 0.4 else fragment
        for fragment in fragments
    ]


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table in ``SCHEMAS`` to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            (column, _ARROW_TYPES[sql_type]) for column, sql_type in fields
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(11)
    genomes = {
        "rich": random_dna(rng, 700, "ACCGGT"),
        "poor": random_dna(rng, 500, "AACGTT"),
    }
    reads, labels = _make_reads_and_labels(rng, genomes)
    return write_tables(
        data_dir,
        dna_reads=reads,
        read_labels=labels,
        read_lines=_make_lines(rng, reads),
        read_updates=_make_updates(reads),
        read_edges=_make_edges(),
        long_reads=_make_long_reads(rng, genomes),
        seq_pairs=_make_pairs(rng),
        ref_contigs=_make_contigs(rng, genomes),
        probe_seqs=_make_probes(genomes),
        dna_samples=[
            (1, "a", "treated", 10),
            (2, "a", "treated", 2),
            (3, "b", "control", 2**31 - 1),
            (4, "c", "control", None),
            (5, "d", None, 1),
            (6, "no reads", "Treated", -3),
        ],
        param_sets=[
            (1, 15, 10, 2, 2, 1, 0, 1),
            (2, 15, 2**31 - 1, -1, 3, 1, 5, 3),
            (3, 1, 40, 0, 0, 0, 0, 2),
            (4, 17, 0, 2, 2**31 - 1, 0, 0, 0),
            (5, 0, 10, 2, -1, 1, 0, 1),
            (6, 2**31 - 1, 10, 2, 1, 1, 0, 2**31 - 1),
        ],
    )


def _make_edge_case_sequences(genome: str) -> list[str | None]:
    read = genome[100:190]
    return [
        None,
        *(read[:length] for length in (0, 1, 15, 16, 20, 21, 22, 30, 40)),
        *(
            with_letter(read, 30 + offset, letter)
            for offset, letter in enumerate("Nn" + INVALID_BASES)
        ),
        *(with_substitution(read, position) for position in (0, 5, 45, 89)),
        with_substitution(with_substitution(read, 40), 44),
        with_substitution(read[:21], 10),
        read[:40] + read[41:],
        read.lower(),
        read[:45].lower() + read[45:] + "\n",
        read + read,
        "N" * 60,
        "T" * 60,
        "AC" * 30,
        "C" + "T" * 30 + "NAA",
        "G" + "A" * 30 + "XAA",
    ]


def _make_reads_and_labels(
    rng: random.Random, genomes: dict[str, str]
) -> tuple[list, list]:
    ids = count(1)
    folds = cycle(["train", "train", "test"])
    reads, labels = [], [(10**6, "rich", "train"), (GREATEST_ID, None, "test")]

    def add_read(seq, sample_id, read_id=None):
        quals = seq and random_dna(rng, len(seq), "IIIIIIIIIIIIIIII554#")
        quals = rng.choice([quals] * 8 + [None, "II", seq and "\u00e9" * len(seq)])
        sequenced_at = MIDNIGHT + timedelta(
            hours=rng.randrange(-30, 30), seconds=-rng.randrange(2)
        )
        received_at = sequenced_at + timedelta(hours=rng.randrange(40))
        sequenced_at = rng.choice([sequenced_at] * 20 + [None, _BEFORE_EPOCH])
        reads.append(
            (read_id or next(ids), seq, quals, sample_id, sequenced_at, received_at)
        )

    for taxon, sample_ids in (("rich", [1, 1, 2]), ("poor", [3, 3, 4, 5, 9, None])):
        for seq in shotgun_reads(rng, genomes[taxon], 120, 7):
            add_read(seq, rng.choice(sample_ids))
            labels.append((reads[-1][0], taxon, next(folds)))
    gc_rich = genomes["rich"]
    repeat_unit = random_dna(rng, 50)
    hairpin_arm = random_dna(rng, 35)
    variant = with_substitution(gc_rich[300:380], 40)
    for seq in [
        variant,
        repeat_unit * 2,
        hairpin_arm + reverse_complement(hairpin_arm),
    ] * 3 + _make_edge_case_sequences(gc_rich):
        add_read(seq, rng.choice([1, 3, None]))
    for start in range(0, 340, 10):
        suffix = rng.choice(
            [ADAPTER + "TTG", ADAPTER[:12], ADAPTER[:11], ADAPTER.lower(), ""]
        )
        add_read(gc_rich[start : start + 50] + "A" * 32 + suffix, 2)
    for read_id in (SMALLEST_ID, GREATEST_ID, -5, 1, 2, 2):
        add_read(gc_rich[:110], 2, read_id)
    reads += reads[5:10]
    amplicon = random_dna(rng, 70)
    for i in range(len(reads) // 2):
        seq = with_substitution(amplicon, i % 70) if i % 4 == 0 else amplicon
        add_read(seq, 1, 10**10 if i % 2 else None)
    return reads, labels


def _make_lines(rng: random.Random, reads: list[tuple]) -> list[tuple]:
    lines = [f"{read_id}\t{seq}" for read_id, seq, *_ in reads if seq is not None]
    lines += [
        f'+0003\t{reads[0][1]}\t"extra\t',
        "-0\t\tx",
        "8\tacgt\t\t",
        *MALFORMED_LINES,
    ]
    rng.shuffle(lines)
    file_names = cycle(["b.tsv", "b.tsv", "B.tsv", "\uffee.tsv", "\U0001f9ec.tsv", ""])
    return [
        (next(file_names), line_number, line, MIDNIGHT)
        for line_number, line in enumerate(lines, 1)
    ]


def _make_updates(reads: list[tuple]) -> list[tuple]:
    seq = reads[20][1]
    later = MIDNIGHT + timedelta(hours=1)
    duplicate_read_ids = sorted(
        {row[0] for row in reads if row[1] == reads[-1][1]} - {10**10}
    )
    changes = [
        (1, "drop", None, MIDNIGHT),
        (2, "put", seq, later),
        (2, "drop", None, MIDNIGHT),
        (3, "put", seq, MIDNIGHT),
        (3, "drop", seq, MIDNIGHT),
        (4, "put", None, MIDNIGHT),
        (5, "PUT", seq, MIDNIGHT),
        (6, None, seq, MIDNIGHT),
        (10**7, "put", seq, MIDNIGHT),
        (10**7, "hold", None, later),
        (10**8, "drop", None, MIDNIGHT),
        # Delete enough duplicates that the amplicon's keys no longer count as repeats.
        *((read_id, "drop", None, later) for read_id in [10**10, *duplicate_read_ids]),
    ]
    changelog = [(update_id, *change) for update_id, change in enumerate(changes)]
    return changelog + changelog[:3]


def _make_edges() -> list[tuple]:
    walks = [
        range(1, 30),
        [3, 5, 3],
        [8, 40, 10],
        [8, 10**9, 10],
        [15, 41, 42, 43],
        [42, 44],
        [45, 46, 20],
        [22, 47, 48, 49, 50],
        [62, 60, 61, 63, 62],
        [70, 71, 70],
        [SMALLEST_ID, GREATEST_ID, -5, SMALLEST_ID, 0],
        [80, 80],
        [1, 1, 2],
        *([100, spoke, 99] for spoke in range(101, 108)),
        *([spoke, 100] for spoke in range(130, 160)),
    ]
    evidence = cycle(["overlap", "kmer", "", None])
    return [(src, dst, next(evidence)) for walk in walks for src, dst in pairwise(walk)]


def _make_long_reads(rng: random.Random, genomes: dict[str, str]) -> list[tuple]:
    gc_rich, gc_poor = genomes.values()
    clean_seqs = shotgun_reads(rng, gc_rich, 500, 40) + shotgun_reads(
        rng, gc_poor, 400, 30
    )
    seqs = [with_noise(rng, seq, 0.01) for seq in clean_seqs]
    seqs += [
        seqs[0],
        reverse_complement(seqs[0]).lower(),
        gc_rich[:300] + gc_poor[:300],
        gc_rich[200:400] + gc_rich[:300],
    ]
    seqs += [
        with_letter(gc_rich, 300, "\U0001f9ec"),
        "A" * 250,
        gc_rich[:29],
        gc_rich[:30],
        "",
        None,
    ]
    rows = list(enumerate(seqs, -2))
    return rows + rows[:1]


def _make_pairs(rng: random.Random) -> list[tuple]:
    edge_cases = [
        None,
        "",
        "A",
        "acgt",
        "ACGT",
        "AGT",
        "A-GT",
        "AC\0",
        "N\U0001f9ecN",
        "AAC",
        "CAA",
    ]
    rows = [(a, b, None, None) for a in edge_cases for b in edge_cases]
    for fold in ["train", "train", "test"] * 8:
        seq = random_dna(rng, rng.randrange(30, 70))
        rows.append((seq, with_noise(rng, seq[rng.randrange(9) :], 0.05), True, fold))
        rows.append((seq, random_dna(rng, 50), False, fold))
    rows += [
        ("", "ACG", True, "train"),
        (None, "ACG", True, "train"),
        ("AC", "AC", True, "Train"),
    ]
    rows_with_ids = [(pair_id, *row) for pair_id, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::20]


def _make_contigs(rng: random.Random, genomes: dict[str, str]) -> list[tuple]:
    gc_rich, gc_poor = genomes.values()
    return [
        (1, with_substitution(gc_rich[20:400], 150), "rich"),
        (
            2,
            reverse_complement(gc_rich[350:]).lower() + "NNNN" + random_dna(rng, 60),
            "rich",
        ),
        (3, gc_poor[:300] + gc_rich[600:650], "poor"),
        (4, gc_poor[280:], None),
        (5, None, "poor"),
        (6, "", ""),
        (-7, "A" * 25 + "\u00df" + random_dna(rng, 9000), "Poor"),
    ]


def _make_probes(genomes: dict[str, str]) -> list[tuple]:
    gc_rich, gc_poor = genomes.values()
    return [
        (1, ADAPTER, "adapter"),
        (2, ADAPTER.lower(), "adapter"),
        (3, gc_rich[:11], "adapter"),
        (4, "AC.*[GT]+\\'ACGT", "adapter"),
        (5, None, "adapter"),
        (6, reverse_complement(gc_poor[100:200]), "vector"),
        (7, gc_rich[5:45], "marker"),
        (8, gc_poor[:60], "Marker"),
        (9, "", "marker"),
        (10, "A" * 40, None),
    ]
