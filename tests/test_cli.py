"""The command-line job runner (made-up tables)."""

import os

from furrow.__main__ import main
from hub import worked_example, write_hub


def test_cli_runs_a_job_into_the_given_folder(spark, scratch, capsys):
    root = write_hub(spark, os.path.join(scratch, "hub"), worked_example())
    out = os.path.join(scratch, "out")
    main(["legacy-availability", "--root", root, "--out", out])
    assert "legacy-availability: 9 rows" in capsys.readouterr().out
    assert sorted(os.listdir(os.path.join(out, "as_of=2021-06-14"))) == ["plain_matrix", "plain_series"]
