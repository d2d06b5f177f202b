import re
from pathlib import Path

from foldwise.catalogue import discover_jobs

README = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")


def extract_example(name: str) -> str:
    (code,) = (
        code
        for code in re.findall(r"```python\n(.*?)```", README, re.DOTALL)
        if name in code
    )
    return code


def test_readme_lists_every_job():
    assert [name for name in discover_jobs() if f"`{name}`" not in README] == []


def test_readme_examples_run_on_custom_table(spark):
    feature_exprs = (
        "int(id % 7) AS length",
        "float(sin(id)) AS weight",
        "nullif(cos(id), 1) AS heat",
    )
    parts_df = spark.range(400).selectExpr(
        "concat('part-', id) AS part",
        *feature_exprs,
        "2 * length AS wear",
        "weight AS noise",
    )
    namespace = {"parts": parts_df}
    exec(extract_example("RandomForest"), namespace)
    assert namespace["cv_mee"][-1] < namespace["cv_mee"][0]
    exec(extract_example("StepSearch"), namespace)
    assert namespace["errors"].shape == (2, 6) and namespace["errors"].max() < 0.1
