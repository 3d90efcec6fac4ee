"""End-to-end tests for the batch jobs: arguments, outputs, reruns and failure recovery."""

import random
import re

import pytest

from strandloom import __main__ as plan_command
from strandloom.jobs import kmer_index, read_alignment, read_graph, read_intake
from strandloom.jobs.training import classify_overlaps, classify_taxa
from strandloom.settings import STRICT
from strandloom.sources.tables import SCHEMAS
from tests import made_up
from tests.compare import assert_rows, collect_rows

# The last two lines are intentionally malformed.
LINES = "1\tACGTA\n2\tACGTT\n3\tACGAA\n4\tAC\n5\taaaaa\n6\tANAC\n7\tAXAC\n1\tACGG\nx\tACG\n8\n"
INDEX_LINES = [("(1,[1, 1, 2, 3])",), ("(6,[1, 1, 2, 3])",)]

READS_SCHEMA = "read_id BIGINT, seq STRING"
GENOME = made_up.random_dna(random.Random(2), 60)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*arguments, **options):
    raise SimulatedJobFailure


@pytest.fixture
def source(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "reads.tsv").write_text(LINES)
    return str(tmp_path / "in")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "out")


def test_index_job_overwrites_output_and_reports_elapsed_time(
    spark, source, tmp_path, capsys
):
    target = tmp_path / "out"
    (target / "_temporary").mkdir(parents=True)
    (target / "part-left-by-a-stopped-run").write_text("(9,[9])\n")

    assert kmer_index.main([source, str(target), "2", "2"]) == 0

    assert re.search(r"finished in [\d.]+ seconds", capsys.readouterr().out)
    assert_rows(spark.read.text(str(target)), INDEX_LINES)
    malformed_df = spark.read.parquet(str(target / kmer_index.MALFORMED_FOLDER))
    assert_rows(
        malformed_df.select("line_text", "reason"),
        [("x\tACG", "bad_id"), ("8", "no_sequence")],
    )


@pytest.mark.parametrize("arguments", ["", "in out 2", "in out 2 2 2", "in out two 2"])
def test_invalid_arguments_exit_with_status_one(arguments):
    with pytest.raises(SystemExit) as exc_info:
        kmer_index.main(arguments.split())
    assert exc_info.value.code == 1


def test_validation_failure_preserves_input_and_existing_output(
    spark, source, target, configure
):
    assert kmer_index.main([source, target, "2", "2"]) == 0
    assert kmer_index.main([source, target, "0", "2"]) == 1
    assert kmer_index.main([f"{source}/reads.tsv", source, "2", "2"]) == 1
    configure({STRICT.name: "true"})
    assert kmer_index.main([source, target, "3", "2"]) == 1
    assert_rows(spark.read.text(target), INDEX_LINES)
    assert spark.read.text(source).count() == LINES.count("\n")


def test_graph_job_overwrites_vertex_and_edge_tables(spark, source, target):
    for coverage in ("1", "2"):
        assert read_graph.main([source, target, "2", coverage]) == 0
    vertices_df = spark.read.parquet(f"{target}/vertices")
    assert (
        vertices_df.count() == 7 and vertices_df.where("id = 1").first().seq == "ACGTA"
    )
    assert_rows(
        spark.read.parquet(f"{target}/edges"), [(1, 2, ""), (1, 3, ""), (2, 3, "")]
    )


def test_alignment_job_resumes_from_completed_stages(
    spark, source, target, monkeypatch
):
    arguments = [source, target, "2", "2", "2", "1", "2"]
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(read_alignment, "align_links", stop)
        read_alignment.main(arguments)
    monkeypatch.setattr(read_alignment, "filtered_postings", stop)
    monkeypatch.setattr(read_alignment, "link_reads", stop)

    assert read_alignment.main(arguments) == 0

    alignments_df = spark.read.parquet(f"{target}/alignments")
    assert_rows(alignments_df, [(1, 2, 2, 1), (1, 3, 2, 1), (2, 3, 2, 2)])


def test_alignment_job_recomputes_when_options_or_input_change(
    spark, source, target, tmp_path
):
    def run_alignment(**options):
        return read_alignment.align_read_files(
            spark, source, target, 2, 2, 2, **options
        )

    run_alignment()
    assert_rows(
        run_alignment(mismatch_cost=3), [(1, 2, 2, 3), (1, 3, 2, 3), (2, 3, 2, 6)]
    )
    (tmp_path / "in" / "more.tsv").write_text("8\tACGC\n9\tACGC\n")
    assert_rows(run_alignment(mismatch_cost=3), [])


def test_ingest_loads_or_quarantines_each_line_exactly_once(spark, source, target):
    for _ in range(2):
        assert read_intake.main(["ingest", source, target]) == 0
    reads_df, quarantine_df = (
        spark.read.parquet(f"{target}/{name}") for name in ("reads", "quarantine")
    )
    assert_rows(
        reads_df.select("line_no", "read_id"), enumerate([1, 2, 3, 4, 5, 6, 7, 1], 1)
    )
    assert_rows(
        quarantine_df.select("line_no", "reason"), [(9, "bad_id"), (10, "no_sequence")]
    )


def test_renumbered_files_are_valid_input(spark, source, target):
    assert read_intake.main(["renumber", source, target]) == 0
    id_map_df = spark.read.parquet(f"{target}/id_map").select("new_id", "old_name")
    assert_rows(id_map_df, enumerate("12345671x", 1))
    report_df = read_intake.take_in_files(
        spark, "validate", f"{target}/lines", f"{target}/checked"
    )
    assert {row.verdict for row in report_df.collect()} == {"too_short"}


def test_held_out_labels_do_not_leak_into_taxon_model(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (i, made_up.random_dna(rng, 200, "AATTCG" if i % 2 else "ATCCGG"))
        for i in range(80)
    ]
    reads_df = spark.createDataFrame(rows, READS_SCHEMA)
    results = []
    for shift in (0, 1):
        labels_df = spark.range(80).selectExpr(
            "id AS read_id",
            "if(id < 60, 'train', 'test') AS fold",
            f"string((id + if(fold = 'test', {shift}, 0)) % 2) AS taxon",
        )
        predictions_df = classify_taxa(reads_df, labels_df, f"{tmp_path}/{shift}")
        results.append(sorted(collect_rows(predictions_df)))
        assert_rows(
            spark.read.parquet(f"{tmp_path}/{shift}/report"), [(20, 1.0 - shift)]
        )
    assert results[0] == results[1]


def test_overlap_model_and_report_are_saved_with_single_training_class(spark, tmp_path):
    rows = [(1, "ACGT", "ACGT", True, "train"), (2, "acgt", "ACGT", False, "test")]
    predictions_df = classify_overlaps(
        spark.createDataFrame(rows, SCHEMAS["seq_pairs"]), str(tmp_path)
    )
    assert_rows(predictions_df, [(1, 1.0, True), (2, 1.0, True)])
    assert (tmp_path / "model" / "metadata").is_dir()
    assert_rows(spark.read.parquet(f"{tmp_path}/report"), [(1, 0.0, 0.0, None)])


def test_cli_runs_plan_by_name(spark, sample_tables, target):
    assert plan_command.main(["kmer_totals", sample_tables, target]) == 0
    assert {row.band for row in spark.read.parquet(target).collect()} == {
        "rare",
        "kept",
        "repeat",
    }


def test_cli_refuses_to_overwrite_input_table(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path)
    assert (
        plan_command.main(["kmer_totals", data_dir, f"{data_dir}/long_reads.parquet"])
        == 1
    )
    assert (tmp_path / "long_reads.parquet").is_file()
