"""Single-machine reference implementations used to validate the Spark parser and models."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd

from tests.compare import run_sql_to_pandas
from tillroll.plans import cleaning_sql, inputs_sql

CATEGORICAL_FEATURES = ("region", "category")
NUMERIC_FEATURES = ("quantity", "profit", "order_month")


def load_labelled_rows(data_dir: str) -> pd.DataFrame:
    return run_sql_to_pandas(data_dir, inputs_sql.LABELLED_ROWS)


def clean_sales(data_dir: str) -> pd.DataFrame:
    return run_sql_to_pandas(data_dir, cleaning_sql.CLEAN_SALES)


def requests(data_dir: str) -> pd.DataFrame:
    return run_sql_to_pandas(data_dir, inputs_sql.VALIDATED_REQUESTS)


def parse_csv_line(line: str) -> list[str] | None:
    """Parse a CSV line character by character; return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


class DenseLinearModel:
    """Minimum-norm least squares on the full design matrix."""

    def __init__(self, rows: pd.DataFrame, without: str | None = None):
        features = [
            name
            for name in CATEGORICAL_FEATURES + NUMERIC_FEATURES
            if name != without and rows[name].notna().any()
        ]
        self.fills = {
            name: (
                min(rows[name].mode())
                if name in CATEGORICAL_FEATURES
                else rows[name].median()
            )
            for name in features
        }
        self.levels = {
            name: sorted(set(rows[name].dropna())) for name in CATEGORICAL_FEATURES
        }
        design = self.design(rows)
        centred_target = rows.sales - rows.sales.mean()
        slopes = np.linalg.lstsq(design - design.mean(), centred_target, rcond=1e-12)[0]
        self.slopes = pd.Series(slopes, design.columns)
        self.intercept = rows.sales.mean() - design.mean() @ self.slopes

    def design(self, rows: pd.DataFrame) -> pd.DataFrame:
        columns = {}
        for name, fill_value in self.fills.items():
            values = rows[name].where(rows[name].notna(), fill_value)
            if name in CATEGORICAL_FEATURES:
                for level in self.levels[name]:
                    columns[f"{name.title()}: {level}"] = values == level
            else:
                columns[name.title()] = values
        return pd.DataFrame(columns, rows.index).astype(float)

    def terms(self) -> list[tuple[str, float]]:
        return [("Intercept", self.intercept), *self.slopes.items()]

    def predict(self, rows: pd.DataFrame) -> pd.Series:
        return self.design(rows) @ self.slopes + self.intercept


def metrics(
    sales: pd.Series, predictions: pd.Series
) -> tuple[int, float, float, float | None]:
    errors = sales - predictions
    r2 = 1 - (errors**2).mean() / sales.var(ddof=0) if sales.nunique() > 1 else None
    return len(sales), np.sqrt((errors**2).mean()), errors.abs().mean(), r2


def compute_rounded_metrics(sales: pd.Series, predictions: pd.Series) -> tuple:
    row_count, rmse, mae, r2 = metrics(sales, predictions)
    return (
        row_count,
        round(rmse, 2),
        round(mae, 2),
        None if r2 is None else round(r2, 4),
    )


def compute_error_profile(rows: pd.DataFrame, keys: Sequence[str]) -> list[tuple]:
    profile = []
    for key, group in rows.groupby(list(keys), dropna=False):
        count, rmse, mae, _ = metrics(group.sales, group.prediction)
        key_values = [None if pd.isna(value) else value for value in key]
        profile.append(
            (*key_values, count, group.sales.mean(), group.prediction.mean(), rmse, mae)
        )
    return profile


def build_numeric_design_matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(rows)), rows[list(NUMERIC_FEATURES)].to_numpy(float)]
    )


def compute_exact_min_mae(design: np.ndarray, target: np.ndarray) -> float:
    """Find the minimum MAE by exhaustive search; an optimal fit interpolates rank(design) rows."""
    basis = np.linalg.svd(design, full_matrices=False)[0][
        :, : np.linalg.matrix_rank(design)
    ]
    unique_indices = np.unique(
        np.column_stack([design, target]), axis=0, return_index=True
    )[1]
    subsets = np.array(list(combinations(unique_indices, basis.shape[1])))
    subsets = subsets[np.abs(np.linalg.det(basis[subsets])) > 1e-14]
    coefficients = np.linalg.solve(basis[subsets], target[subsets][..., None])[..., 0]
    return np.abs(coefficients @ basis.T - target).mean(axis=1).min()


def approximate_min_mae(rows: pd.DataFrame) -> float:
    """Upper-bound the minimum MAE on large inputs using iteratively reweighted least squares."""
    design = build_numeric_design_matrix(rows)
    target = rows.sales.to_numpy()
    design[:, 1:] -= np.median(design[:, 1:], axis=0)
    errors = np.ones(len(rows))
    for _ in range(500):
        sqrt_weights = np.maximum(errors, 1e-10) ** -0.5
        coefficients = np.linalg.lstsq(
            design * sqrt_weights[:, None], target * sqrt_weights, rcond=None
        )[0]
        errors = np.abs(target - design @ coefficients)
    return errors.mean()
