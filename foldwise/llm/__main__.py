"""The command line for the corpus jobs: ``python -m foldwise.llm JOB DATA_DIR [OUTPUT]``, or ``--list``."""

from foldwise.__main__ import main

if __name__ == "__main__":
    main(packages=("foldwise.llm",))
