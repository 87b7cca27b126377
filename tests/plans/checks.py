"""Shared assertion helpers for job tests."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd


def assert_exact_split(labels: pd.Series) -> None:
    """Assert that 20% of rows are test and 30% of the rest are validation, both rounded up."""
    num_test = math.ceil(len(labels) / 5)
    num_validate = math.ceil((len(labels) - num_test) * 3 / 10)
    expected = {
        "test": num_test,
        "validate": num_validate,
        "train": len(labels) - num_test - num_validate,
    }
    assert labels.value_counts().to_dict() == expected


def assert_scaled_by_train(pdf: pd.DataFrame, columns: Sequence[str]) -> None:
    """Assert that each ``<column>_scaled`` is min-max scaled using the training split's range."""
    for name in columns:
        train = pdf.loc[pdf.split == "train", name]
        expected = (pdf[name] - train.min()) / (train.max() - train.min() or 1)
        np.testing.assert_allclose(
            pdf[f"{name}_scaled"], expected, rtol=1e-12, err_msg=name
        )


def assert_within_rank_error(estimate: float, values: pd.Series, p: float) -> None:
    """Assert that ``estimate`` is in ``values`` and within 0.1% plus one rank of quantile ``p``."""
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - p * len(values)).min() <= 0.001 * len(values) + 1
