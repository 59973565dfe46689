"""Tests for the CLI. All files and reviews are synthetic."""

import pytest

from passagework import cli
from passagework.models.settings import to_json
from passagework.queries.catalog import all_queries
from passagework.sources.tables import from_rows


def test_query_output_persists_after_scratch_cleanup(spark, sample, tmp_path, capsys):
    cli.main(
        [
            "query",
            "quarantine_failures",
            sample.folder,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "verdict" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(sample.raw_files)


def test_lists_every_query_with_description(capsys):
    cli.main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(all_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_job_requires_explicit_model():
    with pytest.raises(SystemExit):
        cli.parse(["reviews", "a", "b", "c"])
