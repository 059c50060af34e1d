"""Brute-force reference implementations of the library's distributed computations."""

import csv
import io
import re
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd

from returnscope.models.recipes import ORDER_MODEL
from tests.builders import load
from tests.comparison import run_definition

FEATURES = ORDER_MODEL.features


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pairwise_signs = np.sign(scores[labels == 1, np.newaxis] - scores[labels == 0])
    return float((pairwise_signs.mean() + 1) / 2)


def best_f1_threshold(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)

    def f1(threshold: float) -> float:
        predictions = scores >= threshold
        return 2 * labels[predictions].sum() / (predictions.sum() + labels.sum())

    return max((step / 20 for step in range(1, 20)), key=f1)


@dataclass
class LocalLogistic:
    """The order model's logistic regression, fitted in memory by reweighted least squares."""

    train: pd.DataFrame

    def __post_init__(self):
        inputs = self.inputs(self.train)
        labels = self.train["returned"].to_numpy()
        design = inputs.assign(intercept=1.0).to_numpy()
        weights = len(labels) / (2 * np.bincount(labels))[labels]
        penalty = np.diag([1.0] * inputs.shape[1] + [0.0])
        beta = np.zeros(design.shape[1])
        for _ in range(30):
            probs = 1 / (1 + np.exp(-design @ beta))
            hessian = (design.T * weights * probs * (1 - probs)) @ design
            rhs = hessian @ beta + design.T @ (weights * (labels - probs))
            beta = np.linalg.solve(hessian + penalty, rhs)
        self.coefficients, self.intercept = (
            pd.Series(beta[:-1], inputs.columns),
            beta[-1],
        )
        losses = -np.log(np.where(labels == 1, probs, 1 - probs))
        self.objective = weights @ losses + beta @ penalty @ beta / 2

    def inputs(self, df: pd.DataFrame) -> pd.DataFrame:
        columns = {
            name: (df[name] - self.train[name].mean())
            / (self.train[name].std(ddof=0) or 1)
            for name in FEATURES.numerics
        }
        for name in FEATURES.categories:
            for value in set(_to_strings(self.train[name])):
                columns[f"{name}_{value}"] = _to_strings(df[name]) == value
        return pd.DataFrame(columns).astype(float)

    def log_odds(self, df: pd.DataFrame) -> pd.Series:
        return self.inputs(df) @ self.coefficients + self.intercept

    def probability(self, df: pd.DataFrame) -> pd.Series:
        return 1 / (1 + np.exp(-self.log_odds(df)))


def build_training_examples(data_dir) -> pd.DataFrame:
    """Return the order model's examples in chronological order, indexed by order id."""
    orders = run_definition(data_dir, "split_orders").query("usable")
    return orders.sort_values(["order_date", "order_id"]).set_index("order_id")


def export_files(data_dir) -> list[tuple[str, str, list[list[str]]]]:
    """Return each export file's name, kind and parsed CSV records, header first."""
    parsed = []
    for file in load(data_dir, "export_files").to_pylist():
        lines = io.StringIO(file["content"].decode("latin-1"), newline="")
        parsed.append(
            (file["file_name"], file["kind"], list(filter(None, csv.reader(lines))))
        )
    return parsed


def column_name(header: str) -> str:
    return "_".join(re.findall("[a-z0-9]+", header.lower()))


def read_export_records(data_dir, kind: str) -> list[tuple[str, int, dict | None]]:
    """Return each record's file name, number and field dict (None if its field count is wrong)."""
    result = []
    for file_name, file_kind, records in export_files(data_dir):
        if file_kind != kind or not records:
            continue
        names = [
            re.sub("^country_region$", "country", column_name(name))
            for name in records[0]
        ]
        for number, record in enumerate(records[1:], start=1):
            defaults = {
                "market": "US",
                "order_priority": "Medium",
                "shipping_cost": "0",
            }
            fields = defaults | {
                name: text or None for name, text in [*zip(names, record)][::-1]
            }
            result.append(
                (file_name, number, fields if len(record) == len(names) else None)
            )
    return result


def read_valid_export_lines(data_dir, kind: str, schema: dict[str, str]) -> list[tuple]:
    """Return export records cast to ``schema``, skipping malformed records."""
    lines = []
    for file_name, number, fields in read_export_records(data_dir, kind):
        try:
            values = fields and [
                _parse_value(fields.get(name), dtype) for name, dtype in schema.items()
            ]
        except ValueError:
            continue
        if values:
            lines.append((file_name, number, *values))
    return lines


def _parse_value(text: str | None, data_type: str):
    if text is None or data_type == "string":
        return text
    if data_type == "date" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return date.fromisoformat(text)
    if data_type == "double" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return float(text)
    if (
        data_type == "int"
        and re.fullmatch("-?[0-9]+", text)
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    raise ValueError(text)


def _to_strings(values: pd.Series) -> pd.Series:
    return values.astype("string").fillna("nan")
