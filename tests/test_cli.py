import csv
import shlex

import pytest

from grantline.cli import main
from grantline.plans.registry import discover_jobs


@pytest.fixture
def grantline(spark, capsys):
    def run_cli(command: str) -> str:
        main(shlex.split(command), spark)
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_ingestion_to_export_and_report(spark, grantline, tmp_path):
    data_dir = tmp_path / "data"
    source_file = tmp_path / "list.csv"
    log_arg = f"--log {data_dir}/topic_messages.parquet"
    table_arg = f"--table {data_dir}/fundings.parquet"
    produce_command = f"produce --data {data_dir} {log_arg} --state {tmp_path}/state"
    grantline(f"consume {log_arg} {table_arg}")

    for lines, n_new in (
        ("P1,A,01,10\nP2,A,2A,20\n", 2),
        ("P2,A,2A,20.0\nP3,B,01,30\n", 1),
    ):
        source_file.write_text(
            "Code projet,Acteur,Code département,Total autorisé\n" + lines,
            encoding="utf-8",
        )
        grantline(f"land-snapshot {source_file} --data {data_dir}")
        assert grantline(produce_command) == f"{n_new} messages sent\n"
    source_file.write_text(
        "code_projet;acteur;code_departement;total_autorise\nP4;C;981;40\n"
    )
    grantline(f"land-files {source_file} --data {data_dir}")
    assert grantline(f"{produce_command} --mode batch") == "1 messages sent\n"
    grantline(f"consume {log_arg} {table_arg}")

    assert grantline(
        f"export {table_arg} --to {tmp_path}/export --single-file"
    ).startswith("4 rows exported")
    [export_file] = (tmp_path / "export").rglob("*.csv")
    rows = csv.DictReader(export_file.read_text(encoding="utf-8").splitlines())
    department_by_project = {
        row["code_projet"]: row["code_departement"] for row in rows
    }
    assert department_by_project == {"P1": "01", "P2": "2A", "P3": "01", "P4": "981"}

    grantline(f"run geo_spread --data {data_dir} --save {tmp_path}/report")
    assert (
        spark.read.parquet(f"{tmp_path}/report")
        .filter("level = 'total'")
        .first()
        .authorised
        == 100
    )
    assert grantline(f"run log_table_reconcile --data {data_dir}").count("equal") == 4


def test_jobs_command_lists_all_jobs_with_descriptions(grantline):
    descriptions = dict(
        line.split(maxsplit=1) for line in grantline("jobs").splitlines()
    )
    assert descriptions == {name: job.__doc__ for name, job in discover_jobs().items()}


@pytest.mark.parametrize(
    "command",
    [
        "run no_such_job --data in",
        "run geo_spread --data in --output out",
        "produce --data a --log b --state c --mode d",
    ],
)
def test_rejects_invalid_arguments(grantline, command):
    with pytest.raises(SystemExit):
        grantline(command)
