"""The command line lists every job and refuses unknown ones."""

from __future__ import annotations

import pytest

from ledgerflow.__main__ import jobs, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(jobs()) and {"billing_mart", "stage_folder", "refresh_billing"} <= listed


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])


def test_time_is_refused_by_jobs_that_stamp_none():
    with pytest.raises(SystemExit):
        main(["latest_per_key", "/nowhere", "--as-of", "2025-12-01T18:00:00Z"])
