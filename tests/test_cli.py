from pathlib import Path

import pytest

from tractwise import cli
from tractwise.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _cores: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    descriptions = dict(
        line.strip().split(": ", 1) for line in lines if line.startswith(" ")
    )
    assert descriptions.keys() == JOBS.keys()


def test_build_reports_reused_datasets(awkward_dir, tmp_path, capsys):
    for options, reused in (([], "false"), ([], "true"), (["--rebuild"], "false")):
        cli.main(
            [
                "build",
                "--input",
                awkward_dir,
                "--output",
                str(tmp_path),
                *options,
                "rental_price_index",
            ]
        )
        (summary,) = (
            line
            for line in capsys.readouterr().out.splitlines()
            if "rental_price_index" in line
        )
        assert reused in summary


@pytest.mark.parametrize("job", ["page_links", "electricity_use_load"])
def test_run_prints_result_path(awkward_dir, tmp_path, capsys, job):
    cli.main(
        [
            "run",
            job,
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--format",
            "tsv",
        ]
    )
    files = Path(capsys.readouterr().out.strip()).glob("*.csv")
    assert any(len(file.read_text().splitlines()) > 1 for file in files)


def test_run_passes_options_to_job_and_reports_findings(
    spark, awkward_dir, tmp_path, capsys
):
    path_args = ["--input", awkward_dir, "--output", str(tmp_path)]
    cli.main(["run", "datastore_records", *path_args, "--set", "fields=SEXE,Valor"])
    captured = capsys.readouterr()
    assert spark.read.parquet(captured.out.strip()).columns[-2:] == ["sexe", "valor"]
    assert (
        f"4 rows in {tmp_path}/datastore_records/quarantine/invalid_fetches"
        in captured.err
    )


@pytest.mark.parametrize("job", ["atlas_neighborhoods", "atlas_sorted_values"])
def test_run_deletes_scratch_tables_and_keeps_result(
    spark, awkward_dir, tmp_path, capsys, job
):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(shared_dir.rglob("*.parquet"))
    cli.main(["run", job, "--input", awkward_dir, "--output", str(tmp_path)])
    assert set(shared_dir.rglob("*.parquet")) == files_before
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() > 0


@pytest.mark.parametrize("setting", ["nope=1", "strict=perhaps", "strict"])
def test_rejects_invalid_option_before_running_job(setting):
    with pytest.raises(SystemExit, match="Cannot set"):
        cli.main(
            [
                "run",
                "census_column_drift",
                "--input",
                "absent",
                "--output",
                "absent",
                "--set",
                setting,
            ]
        )
