import numpy as np
import pytest

from foldwise.functions.arrays import monomials
from foldwise.operators.features import Scaling, extremes
from foldwise.roles import ColumnRoles


def test_rejects_column_with_multiple_roles():
    with pytest.raises(ValueError, match="different columns"):
        ColumnRoles("id", ("a", "b"), ("b",))


def test_monomials_are_ordered_by_degree_then_factor():
    row = np.array([[2.0, 3.0]])
    assert monomials(row, 3).tolist() == [[2, 3, 4, 6, 9, 8, 12, 18, 27]]
    assert monomials(row, 2, interactions_only=True).tolist() == [[2, 3, 6]]


@pytest.mark.parametrize(
    ("learn", "scaled"),
    [
        (Scaling.standard, 2.0),
        (Scaling.robust, 2.0),
        (lambda *args: Scaling.minmax(extremes(*args)), 1.5),
    ],
)
def test_scalers_only_centre_constant_columns_and_return_null_for_empty_columns(
    spark, learn, scaled
):
    schema = "`odd. name` double, constant double, empty double"
    train_df = spark.createDataFrame(
        [(2.0, 7.0, None), (4.0, 7.0, np.nan), (np.inf, 7.0, -np.inf)], schema
    )
    scaler = Scaling.from_frame(learn(train_df, train_df.columns).to_frame(spark))
    result = scaler.transform(
        spark.createDataFrame([(5.0, 9.0, 1.0), (np.nan, 7.0, 1.0)], schema)
    ).collect()
    assert list(map(tuple, result)) == [(scaled, 2.0, None), (None, 0.0, None)]
