"""End-to-end CLI tests, from a custom CSV corpus to predictions for new documents."""

from collections import Counter
from pathlib import Path

import pytest

from doclabel.cli import get_jobs, main
from doclabel.execution import create_local_dataframe
from doclabel.sources.outputs import Outputs
from tests.support import assert_same_rows, compute_split_bucket

# Synthetic support tickets.
BODIES = {
    "billing": "my invoice\nhas a wrong charge",
    "login": "my password\nis not accepted",
}
TEAMS = ["billing", "login", "login"] * 30
COLUMN_ARGS = "--id ticket --text-ids --label team --text title text --context".split()


def count_held_out_teams(train_percent: int) -> Counter:
    return Counter(
        team
        for n, team in enumerate(TEAMS)
        if compute_split_bucket(f"T{n}") >= 100 * train_percent
    )


def parse_printed_rows(capsys) -> list[list[str]]:
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    return [[cell.strip() for cell in line.split("|")[1:-1]] for line in lines]


def test_every_job_is_listed_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_jobs().keys()


def test_every_job_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in get_jobs() if f"`{name}`" not in docs] == []


def test_run_prints_and_saves_result(spark, odd_dir, tmp_path, capsys):
    main(["run", "class_weights", odd_dir, "--output-dir", str(tmp_path)])
    assert "center-left" in capsys.readouterr().out
    main(["show", str(tmp_path), "results/class_weights"])
    assert "center-left" in capsys.readouterr().out


@pytest.fixture
def tickets(tmp_path) -> str:
    records = [f'T{n},{team},help,"{BODIES[team]}",,' for n, team in enumerate(TEAMS)]
    path = tmp_path / "tickets.csv"
    path.write_text(
        "\n".join(["ticket,team,title,text,a.b,", *records, "Tblank,login, ,,,"])
    )
    return str(path)


def test_compare_evaluates_both_baselines_at_each_split_ratio(spark, tickets, capsys):
    main(
        [
            "compare",
            tickets,
            "--train-percent",
            "60",
            "80",
            "--num-features",
            "500",
            *COLUMN_ARGS,
        ]
    )
    expected = [
        [f"{percent}.0", model, str(len(TEAMS) - n_test), str(n_test), "1.0"]
        for percent in (60, 80)
        for n_test in [sum(count_held_out_teams(percent).values())]
        for model in ("logistic", "naive_bayes")
    ]
    assert [row[:5] for row in parse_printed_rows(capsys)[1:]] == expected


def test_classify_then_predict(spark, tickets, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    unlabelled_dir = str(tmp_path / "new")
    main(
        [
            "classify",
            tickets,
            output_dir,
            "--train-percent",
            "70",
            "--num-features",
            "500",
            *COLUMN_ARGS,
        ]
    )
    rows = parse_printed_rows(capsys)
    outputs = Outputs(spark, output_dir)
    n_login, n_billing = (
        str(count_held_out_teams(70)[team]) for team in ("login", "billing")
    )
    matrix = rows[rows.index(["true class", "login", "billing", "all"]) :][1:3]
    assert matrix == [
        ["login", n_login, "0", n_login],
        ["billing", "0", n_billing, n_billing],
    ]
    assert ["1", "billing", str(TEAMS.count("billing") - int(n_billing))] in rows
    assert ["ticket", "team", "predicted", "probability"] in rows
    assert "Tblank" in [row[0] for row in rows]
    assert outputs.read("metrics").first().accuracy == 1.0
    records_df = outputs.read("records")
    assert {row.text for row in records_df.collect()} == {*BODIES.values(), None}
    assert len(records_df.inputFiles()) >= min(spark.sparkContext.defaultParallelism, 4)

    unlabelled = [
        (1, None, "Wrong INVOICE charge"),
        (2, "password", "accepted"),
        (3, " ", None),
    ]
    create_local_dataframe(
        spark, unlabelled, "ticket int, title string, text string"
    ).write.parquet(unlabelled_dir)
    main(
        [
            "predict",
            f"{output_dir}/registry",
            unlabelled_dir,
            output_dir,
            "--id",
            "ticket",
        ]
    )
    predictions_df = (
        Outputs(spark, output_dir).read("predictions").select("ticket", "predicted")
    )
    assert_same_rows(predictions_df, [(1, "billing"), (2, "login")])


def test_inspect_shows_blank_records_and_labelled_confusion_matrix(
    spark, tickets, tmp_path, capsys
):
    training_args = ["--train-percent", "70", "--num-features", "500"]
    main(["inspect", tickets, str(tmp_path / "out"), *COLUMN_ARGS, *training_args])
    rows = parse_printed_rows(capsys)
    held_out = count_held_out_teams(70)
    assert ["Tblank", "login", "", "NULL"] in rows
    header_index = rows.index(["label_index", "team", "0_login", "1_billing"])
    assert rows[header_index + 1] == ["0", "login", str(held_out["login"]), "0"]
    assert rows[header_index + 2] == ["1", "billing", "0", str(held_out["billing"])]
