"""The command-line runner writes a job's result where asked."""

from __future__ import annotations

import os

import pytest

from paystar.__main__ import main


def test_cli_writes_job_result(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "profile")
    main(["verify_staging_key_nulls", os.path.join(data_root, "sf0.001"), "--out", out])
    row = spark.read.parquet(out).first()
    assert (row.null_company, row.null_amount, row.null_state, row.null_date) == (0, 0, 0, 0)


def test_cli_rejects_unknown_job(data_root):
    with pytest.raises(SystemExit):
        main(["no_such_job", os.path.join(data_root, "sf0.001")])
