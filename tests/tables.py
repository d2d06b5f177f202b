"""Test input tables: edge-case variants of the source tables, and pandas readers for them."""

import hashlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from foldwise.sources.tables import ATTRIBUTES, INPUTS, PREDICTIONS, SCHEMAS, TARGETS

X = list(INPUTS)
Y = list(TARGETS)
P = list(PREDICTIONS)
A = list(ATTRIBUTES.attributes)

# These lines and strings are synthetic test data, and most are intentionally malformed.
_ELEVEN_FIELDS = ",1" * 11
NUMERIC_LINES = [
    "",
    " \t\r",
    "# only a comment",
    f"007 , +.5{_ELEVEN_FIELDS}\t# padded\r",
    f"7,2.{_ELEVEN_FIELDS}",
    f"8,1e999{_ELEVEN_FIELDS}",
    f"9,nAn{_ELEVEN_FIELDS}",
    f"10,{_ELEVEN_FIELDS}",
    f"11,1d{_ELEVEN_FIELDS}",
    f"12,0x1p3{_ELEVEN_FIELDS}",
    f"13,Infinity{_ELEVEN_FIELDS}",
    f"14,1\n{_ELEVEN_FIELDS}",
    f"15,٣{_ELEVEN_FIELDS}",
    f"-16,1{_ELEVEN_FIELDS}",
    f"{'1' * 19},1{_ELEVEN_FIELDS}",
    f"17,1{_ELEVEN_FIELDS},",
    f"18,{'9' * 20_000}x{_ELEVEN_FIELDS}",
]
CATEGORICAL_LINES = [
    "\t\r",
    " 1 1 1 1 1 1",
    "\t1\t3 3\r2 3 4 2",
    " +1 01 1 1 1 1 1 tag and more",
    " -0 1 1 1 1 1 1 é",
    f" 1 {'9' * 40} 1 1 1 1 1",
    f" 1 {'0' * 40}2 1 1 1 1 1",
    " 1 1.0 1 1 1 1 1",
    " 1 1 1 1 1 1 1\n",
    " 2 1 1 1 1 1 1",
]
EDGE_CASE_TEXTS = [
    *("", " padded ", "#", '"', 'a,"b"', "back\\slash\\", '\\"'),
    *("a\nb", "a\r\nb", "a\rb", "\ufeffé\U0001f600", '\0"\0'),
]

_ONE_THIRD_FILTER = "hash({}) % 3 = 0"
_SKEWED_INPUTS_SQL = ", ".join(
    {
        "x4": "0.1::DOUBLE AS x4",
        "x9": f"if({_ONE_THIRD_FILTER.format('sample_id')}, 240, x9) + 1e4 AS x9",
    }.get(name, f"if({_ONE_THIRD_FILTER.format('sample_id')}, 1.5, {name}) AS {name}")
    for name in INPUTS
)

# Edge cases injected per table: a third of the rows share one key or vector (skew), one feature is constant and
# another has a large offset, and some groups are tiny, single-class or inconsistently spelled.
_EDGE_CASE_QUERIES = {
    "labelled_samples": f"""
        WITH changed AS (SELECT * REPLACE ({_SKEWED_INPUTS_SQL}) FROM source)
        FROM changed UNION ALL SELECT copied.* FROM (FROM changed ORDER BY sample_id LIMIT 1) copied, range(900)""",
    "blind_samples": f"SELECT * REPLACE ({_SKEWED_INPUTS_SQL}) FROM source WHERE hash(sample_id) % 4 = 1",
    "categorical_cases": """
        SELECT * REPLACE (
            CASE WHEN hash(case_id) % 40 = 0 AND subset = 'test' THEN 'untrained'
                 WHEN hash(case_id) % 40 = 1 AND label = 1 THEN 'one label'
                 WHEN hash(case_id) % 800 = 2 THEN 'tiny' ELSE problem END AS problem,
            if(hash(case_id) % 100 = 3, 'Train', subset) AS subset
        ) FROM source WHERE hash(case_id, 1) % 2 = 0""",
    "numeric_lines": """
        FROM source UNION ALL
        SELECT 'odd.blind.csv', generate_subscripts($numeric, 1), 'blind', unnest($numeric)""",
    "categorical_lines": """
        FROM source UNION ALL
        SELECT 'odd/lines.train', generate_subscripts($coded, 1), 'odd', 'train', unnest($coded)""",
    "regression_predictions": f"""
        SELECT * REPLACE (if({_ONE_THIRD_FILTER.format('prediction_id')}, 1, model_id) AS model_id) FROM source""",
    "class_scores": f"""
        SELECT * REPLACE (
            if({_ONE_THIRD_FILTER.format('score_id')}, 999, model_id) AS model_id,
            if(hash(score_id) % 20 = 0, 0 * score, score) AS score
        ) FROM source""",
    "trials": f"""
        SELECT * REPLACE (
            if({_ONE_THIRD_FILTER.format('trial_id')}, 1, study_id) AS study_id,
            coalesce($texts[1 + trial_id % 50], experiment) AS experiment,
            coalesce($texts[1 + trial_id % 70], category) AS category,
            coalesce($texts[1 + trial_id % 300], failure) AS failure,
            coalesce($texts[1 + trial_id % 900], dataset) AS dataset,
            CASE trial_id % 90 WHEN 0 THEN [] WHEN 1 THEN [NULL, 12] ELSE layers END AS layers
        ) FROM source""",
    "epoch_log": """
        FROM source UNION ALL BY NAME
        SELECT -1 AS trial_id, 0 AS fold, epoch, sin(epoch) AS loss, TIMESTAMP '2025-03-01' AS logged_at,
               if(epoch < 20, 'nan'::DOUBLE, -(least(epoch, 2500) // 47)) AS val_loss
        FROM range(3000) r(epoch)""",
    "embeddings": """
        SELECT * REPLACE (
            CASE vec_id % 50 WHEN 0 THEN embedding[2:] WHEN 1 THEN NULL WHEN 2 THEN embedding[2:] || ['nan'::FLOAT]
                 ELSE if(vec_id % 3 = 0, [0.125::FLOAT FOR x IN embedding], embedding) END AS embedding,
            if(vec_id % 70 = 5, NULL, label) AS label
        ) FROM source""",
    "lineitem": """
        SELECT * REPLACE (
            if(l_orderkey % 80 = 16, NULL, l_orderkey) AS l_orderkey,
            CASE hash(l_extendedprice) % 6 WHEN 0 THEN NULL WHEN 1 THEN -7 WHEN 2 THEN -7 ELSE l_partkey % 400 END
                AS l_partkey,
            nullif(l_linenumber, 7) AS l_linenumber,
            CASE l_partkey % 100 WHEN 0 THEN NULL WHEN 1 THEN 'nan'::DOUBLE ELSE l_extendedprice + 300 * l_suppkey END
                AS l_extendedprice
        ) FROM (FROM source WHERE l_orderkey % 8 = 0 UNION ALL FROM source WHERE l_orderkey % 80 = 0)""",
}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    all_params = {
        "numeric": NUMERIC_LINES,
        "coded": CATEGORICAL_LINES,
        "texts": EDGE_CASE_TEXTS,
    }
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            query = _EDGE_CASE_QUERIES.get(name, "FROM source")
            connection.execute(
                f"CREATE OR REPLACE VIEW source AS FROM '{source_dir}/{name}.parquet'"
            )
            query_params = {
                key: values for key, values in all_params.items() if f"${key}" in query
            }
            connection.execute(
                f"COPY ({query}) TO '{output_dir}/{name}.parquet'", query_params
            )


def digest(salt: str, identifier: int) -> str:
    return hashlib.md5(f"{salt}:42:{identifier}".encode()).hexdigest()


def uniform(salt: str, ids: pd.Series) -> np.ndarray:
    return np.array(
        [int(digest(salt, identifier)[:8], 16) / 2**32 for identifier in ids]
    )


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def samples(
    data_dir: str,
    name="labelled_samples",
    finite: list[str] | None = None,
    test_share=0.2,
) -> pd.DataFrame:
    """Return deduplicated samples sorted by ID, with their train/test split and fold assignments.

    Rows with non-finite values in the ``finite`` columns (all columns by default) are dropped.
    """
    df = read(data_dir, name).drop_duplicates("sample_id").sort_values("sample_id")
    df = df[np.isfinite(df if finite is None else df[finite]).all(axis=1)].reset_index(
        drop=True
    )
    fold = (5 * uniform("fold", df.sample_id)).astype(int)
    return df.assign(test=uniform("split", df.sample_id) < test_share, fold=fold)


def cases(data_dir: str) -> pd.DataFrame:
    """Return valid, deduplicated cases sorted by ID.

    ``validates`` flags a 20% validation split of the training cases, stratified by problem and label.
    """
    df = (
        read(data_dir, "categorical_cases")
        .drop_duplicates("case_id")
        .sort_values("case_id")
    )
    is_valid = df.label.isin([0, 1]) & (
        (df[A] >= 1) & (df[A] <= list(ATTRIBUTES.sizes))
    ).all(axis=1)
    df = df[is_valid].astype(dict.fromkeys(["label", *A], int)).reset_index(drop=True)
    strata = df.assign(
        key=[digest("split", case_id) for case_id in df.case_id]
    ).groupby(["problem", "subset", "label"])
    return df.assign(
        validates=(df.subset == "train")
        & (strata.key.rank() <= strata.key.transform("size") // 5)
    )
