"""Test sequencing read files, text indexes, keyed and sorted tables, and scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from strandloom.operators.lines import number_lines
from strandloom.settings import MAX_PLAN_SETTINGS, SMALL_INPUT_BYTES
from strandloom.sources import read_files
from strandloom.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    short_lived_tables,
    tidy,
)
from strandloom.sources.tables import collect_settings
from tests.compare import assert_rows
from tests.made_up import MALFORMED_LINES, SMALLEST_ID

SCHEMA = "key BIGINT, value STRING"


def create_lines_df(spark, lines):
    rows = [("run 1/a.tsv", line) for line in lines]
    return spark.createDataFrame(rows, "file_name STRING, line_text STRING")


def get_input_files(table):
    return [Path(urlparse(uri).path) for uri in table.df.inputFiles()]


def test_valid_lines_are_parsed_without_trimming(spark):
    lines = [
        "5\tACG",
        "+05\t\tx",
        f'{SMALLEST_ID}\t ac \t"\t',
        f"{'0' * 30}7\tA",
        *MALFORMED_LINES,
    ]
    reads_df = read_files.valid_reads(create_lines_df(spark, lines)).drop("file_name")
    assert_rows(reads_df, [(5, "ACG"), (5, ""), (SMALLEST_ID, " ac "), (7, "A")])


def test_malformed_lines_stay_malformed_after_text_round_trip(spark, tmp_path):
    lines_df = create_lines_df(spark, MALFORMED_LINES).orderBy(F.desc("line_text"))
    read_files.write_lines(lines_df, str(tmp_path))
    written_df = read_files.scan_lines(spark, str(tmp_path))
    assert (
        read_files.malformed_lines(written_df).count()
        == written_df.count()
        == len(MALFORMED_LINES)
    )
    assert all("run_1_a.tsv" in row.file_name for row in written_df.collect())


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    for name, num_lines in (("a", 900), ("b", 3)):
        (tmp_path / name).write_text(
            "".join(f"{name} {n}\n" for n in range(1, num_lines + 1))
        )
    configure({"spark.sql.files.maxPartitionBytes": 700})
    lines_df = number_lines(read_files.scan_ordered_lines(spark, str(tmp_path)))
    matched_df = lines_df.where("line_text = concat(right(file_name, 1), ' ', line_no)")
    assert matched_df.count() == lines_df.count() == 903


def commit_and_verify(table, commits):
    """Commit each dict of changes, then verify the previous and current table versions."""
    expected = {}
    for version, changes in enumerate(commits):
        changes_df = table.spark.createDataFrame(changes.items(), SCHEMA)
        table.commit(version, changes_df, F.isnull("value"))
        assert_rows(table.read(version - 1), expected.items())
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows(table.read(), expected.items())


def test_operator_cleans_up_unreferenced_scratch_tables(spark):
    @tidy
    def materialize_twice():
        tables.append(materialize(spark.range(3)))
        tables.append(materialize(tables[0].df))
        return tables[1].df

    tables = []
    assert materialize_twice().count() == 3
    assert [get_input_files(table)[0].exists() for table in tables] == [False, True]


def test_materialize_collects_metrics_and_writes_to_checkpoint_dir(spark):
    nested_df = spark.range(100).selectExpr(
        "id", "array_repeat(struct(repeat('A', 100)), 10) AS nested"
    )
    table = materialize(nested_df, greatest=F.max("id"))
    assert (table.rows, table.metrics["greatest"]) == (100, 99)
    assert 100_000 < table.bytes < 200_000
    assert all(
        path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        for path in get_input_files(table)
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_scope_exit_deletes_only_tables_created_in_scope(spark):
    outer_table = materialize(spark.range(3))
    with short_lived_tables():
        temp_files = get_input_files(materialize(spark.range(3)))
    assert temp_files and not any(path.exists() for path in temp_files)
    assert outer_table.df.count() == 3


def test_collect_settings_raises_instead_of_truncating(spark, configure):
    configure({MAX_PLAN_SETTINGS.name: 3})
    with pytest.raises(ValueError, match="more than 3"):
        collect_settings(spark.range(4), "numbers")
