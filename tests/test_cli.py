import shutil
from datetime import date
from pathlib import Path

import pytest

from clientela.cli import main
from clientela.plans.catalog import JOBS
from tests.comparison import rows


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in listed_jobs] == list(JOBS)


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"| `{name}` |" not in jobs_doc] == []


@pytest.mark.parametrize(
    ("job", "setting"),
    [
        ("contact_encryption", "keys={}"),
        ("best_contact", "month=soon"),
        ("best_contact", "month=2026-02-15"),
    ],
)
def test_run_reports_invalid_setting_before_job_starts(job, setting, capsys):
    assert main(["run", job, "--data", "not read", "--set", setting]) == 2
    assert setting.partition("=")[0] in capsys.readouterr().err


def test_run_writes_result_to_output_path(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "merchants")
    assert (
        main(
            [
                "run",
                "top_merchants",
                "--data",
                data_dir,
                "--set",
                "top=2",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert {row.merchant_rank for row in spark.read.parquet(output_path).collect()} == {
        1,
        2,
    }


def test_consent_reports_resume_date_on_failure(data_dir, warehouse, tmp_path, capsys):
    args = [
        "--landing",
        str(tmp_path),
        "--data",
        data_dir,
        "--database",
        warehouse.database,
    ]
    assert main(["consent", *args, "--date", "2026-03-09"]) == 1
    assert (
        "no consent rows for 2026-03-08; resume from 2026-03-09"
        in capsys.readouterr().err
    )


def test_follow_does_not_reingest_files_on_rerun(data_dir, sql, warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{data_dir}/ticket_payments.parquet", tmp_path / "landing")
    path_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--checkpoint",
        str(tmp_path / "state"),
        "--data",
        data_dir,
    ]
    for _ in range(2):
        assert (
            main(["follow", "payments", *path_args, "--database", warehouse.database])
            == 0
        )
    payment_count_df = (
        warehouse.table("daily_payment_totals").read().groupBy().sum("payments")
    )
    assert (
        rows(payment_count_df)
        == sql.sql("SELECT count(*) FROM ticket_payments").fetchall()
    )
