"""Test that streaming jobs produce the same result when restarted after a mid-batch failure."""

import pytest
from pyspark.errors import StreamingQueryException

from strandloom.jobs import watch
from strandloom.plans import linking_sql, streams_sql
from strandloom.sources.read_files import malformed_lines
from strandloom.sources.tables import SCHEMAS, load_table
from strandloom.streaming import (
    kmer_index,
    probe_alerts,
    read_ingest,
    read_links,
    runner,
    sample_yield,
    saturation,
)
from strandloom.streaming.arrivals import backfill_lines, backfill_reads
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import MIDNIGHT

RESULT_TABLES = {
    kmer_index: streams_sql.LINE_POSTINGS,
    read_ingest: streams_sql.LATEST_CALLS,
    read_links: linking_sql.READ_LINKS,
    saturation: streams_sql.DAILY_SATURATION,
    sample_yield: streams_sql.HOURLY_YIELD,
    probe_alerts: streams_sql.PROBE_ALERTS,
}


def name_of(job):
    return job.__name__.rpartition(".")[2]


def stopping_in_second_batch(stream, merge, *arguments):
    """Start a query that fails after writing its second micro-batch, before Spark commits it."""

    def merge_and_fail(batch_df, batch_id):
        merge(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")

    return runner.start_merging(stream, merge_and_fail, *arguments)


@pytest.mark.parametrize("job", RESULT_TABLES, ids=name_of)
def test_restart_preserves_exactly_once_semantics(
    job, spark, odd_tables, tmp_path, monkeypatch
):
    input_path = str(tmp_path / "arrivals")
    path = str(tmp_path / "tables")
    reads_df, lines_df = (
        load_table(spark, odd_tables, name) for name in ("dna_reads", "read_lines")
    )
    if job is kmer_index:
        backfill_lines(lines_df, input_path)
    else:
        backfill_reads(reads_df, input_path)
    arguments = [name_of(job), input_path, path, "--files-per-batch=3"]
    if job is probe_alerts:
        arguments.append(f"--probes={odd_tables}/probe_seqs.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        # The patch target must match the name the job imports runner.start_merging under.
        patch.setattr(job, "start_merging", stopping_in_second_batch)
        watch.main(arguments)

    assert watch.main(arguments) == 0

    assert (tmp_path / "tables" / "progress" / "commits" / "2").exists()
    result_df = (
        job.read_alerts(spark, path)
        if job is probe_alerts
        else job.table(spark, path).read()
    )
    assert_matches_sql(result_df, RESULT_TABLES[job], odd_tables)
    if job is kmer_index:
        assert (
            spark.read.parquet(f"{path}/malformed").count()
            == malformed_lines(lines_df).count()
        )
    if job is read_ingest:
        rejected_df = reads_df.where("seq IS NULL OR seq = ''")
        assert spark.read.parquet(f"{path}/quarantine").count() == rejected_df.count()


def test_recovers_from_failure_between_state_and_link_commits(
    spark, odd_tables, tmp_path, monkeypatch
):
    def fail_on_second_batch(lists_df, original_fn=read_links.weighted_links):
        if any(tmp_path.glob("tables/keys/commits-1-*")):
            raise RuntimeError("stopped")
        return original_fn(lists_df)

    path = str(tmp_path / "tables")
    stream = backfill_reads(
        load_table(spark, odd_tables, "dna_reads"), str(tmp_path / "arrivals")
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(read_links, "weighted_links", fail_on_second_batch)
        read_links.start(stream, path).awaitTermination()
    assert read_links.table(spark, path).latest_version() == 0

    read_links.start(stream, path).awaitTermination()

    assert_matches_sql(
        read_links.table(spark, path).read(), linking_sql.READ_LINKS, odd_tables
    )


def test_deduplicates_redelivered_reads_across_runs(spark, tmp_path):
    input_path = str(tmp_path / "arrivals")
    path = str(tmp_path / "tables")
    for read_ids in ([1, 1, 2], [2], [1, 3]):
        rows = [
            (read_id, "ACGT", None, None, MIDNIGHT, MIDNIGHT) for read_id in read_ids
        ]
        spark.createDataFrame(rows, SCHEMAS["dna_reads"]).write.mode("append").parquet(
            input_path
        )
        watch.watch(spark, "sample_yield", input_path, path)
    assert_rows(sample_yield.table(spark, path).read(), [(None, MIDNIGHT, 3, 12, 3)])
