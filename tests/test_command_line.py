import pytest

from foldwise.__main__ import main
from foldwise.catalogue import discover_jobs


def test_list_prints_every_job_with_description(capsys):
    main(["--list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "anywhere"])
