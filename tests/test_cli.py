"""The command line: job registry and a load into persistent tables."""

import os
import tempfile
import time

from landfall.cli import main, targets_in
from landfall.operators.limits import TableContract
from landfall.survey import QUESTION_MEMBER, RESPONSE_MEMBER
from tests.archive_fixtures import answer_row, question_csv, response_csv, zip_bytes


def test_run_writes_output(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-run-"), "result")
    main(["run", "cohort_filter_funnel", f"{data_dir}/sf0.001", "--output", out])
    assert spark.read.parquet(out).count() == 8


def test_load_then_refresh_into_tables(spark):
    landing = tempfile.mkdtemp(prefix="cli-landing-")
    tables = tempfile.mkdtemp(prefix="cli-tables-")
    data = zip_bytes({
        QUESTION_MEMBER: question_csv([("QID1", "Q1", "made-up question")]),
        RESPONSE_MEMBER: response_csv([answer_row(1), answer_row(2)]),
    })
    path = os.path.join(landing, "data_20240101000000.zip")
    with open(path, "wb") as f:
        f.write(data)
    os.utime(path, (time.time() - 60, time.time() - 60))
    main(["load", landing, "--tables", tables])
    targets = targets_in(spark, tables, TableContract.responses())
    assert targets.responses.read().count() == 2
    main(["refresh", landing, "--tables", tables, "--checkpoint", os.path.join(tables, "_refresh")])
    assert targets.responses.read().count() == 2
    assert targets.questions.read().count() == 1


def test_properties_file_and_jdbc_targets(spark, tmp_path):
    from landfall.cli import jdbc_targets, read_properties

    path = tmp_path / "db.properties"
    # Made-up connection settings.
    path.write_text("# made up\nuser = loader\npassword=not-a-real-secret\n\n")
    props = read_properties(str(path))
    assert props == {"user": "loader", "password": "not-a-real-secret"}
    # Made-up database address; nothing connects to it.
    targets = jdbc_targets(spark, "jdbc:postgresql://db.invalid/survey", props, TableContract.responses(), False)
    assert targets.responses.assigns_ids == "response_id"
    assert targets.responses.schema.fieldNames()[:2] == ["response_id", "Country"]


def test_validate_prints_statuses(spark, capsys):
    landing = tempfile.mkdtemp(prefix="cli-validate-")
    with open(os.path.join(landing, "data_20240101000000.zip"), "wb") as f:
        f.write(b"")
    with open(os.path.join(landing, "data_20240102000000.zip"), "wb") as f:
        f.write(zip_bytes({QUESTION_MEMBER: question_csv([("QID1", "Q1", "made-up question")])}))
    main(["validate", landing])
    out = capsys.readouterr().out
    assert "empty" in out and "missing_member" in out
