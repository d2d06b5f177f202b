from foldwise.models.numeric_svc import NumericSvc
from foldwise.plans.margin_classifiers import default_grid


def test_most_expensive_kernel_uses_all_cores_on_large_table(layout_when_large):
    assert layout_when_large(
        lambda rows: NumericSvc(rows).validate(rows.folds()[0], default_grid(1))
    ) == (1, 1)
    assert layout_when_large(
        lambda rows: NumericSvc(rows).fit(rows.everything(), default_grid(1)[:3])
    ) == (1, 1)
