from pathlib import Path

from foldwise.__main__ import main


def test_all_corpus_jobs_are_listed_and_documented_in_readme(capsys):
    main(["--list"], packages=("foldwise.llm",))
    job_names = [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ]
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    assert len(job_names) == 13 and all(f"`{name}`" in readme for name in job_names)
