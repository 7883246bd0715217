"""Brute-force Python reference implementations of jobs that cannot be expressed in SQL."""

import csv
import io
import json
import math
import re
from collections.abc import Sequence

import numpy as np

from wagelens.schema import AMOUNT_COLUMNS, SOURCE_KEY_BY_COLUMN


def _to_int_or_none(number: float | None) -> int | None:
    is_int32 = (
        number is not None and -(2**31) <= number < 2**31 and number == int(number)
    )
    return int(number) if is_int32 else None


def parse_line(line: str) -> tuple[str, object]:
    """Return the parse status of a landing file line and its JSON value, if any."""

    def reject_infinity(constant: str) -> None:
        if constant != "NaN":
            raise ValueError(constant)

    if not line.strip(" \t\r\n"):
        return "blank", None
    try:
        value = json.loads(line, parse_constant=reject_infinity)
    except ValueError:
        return "malformed", None
    return "loaded" if isinstance(value, dict) else "not_object", value


def document_fields(document: dict) -> tuple:
    def cast_value(name: str, value: object) -> object:
        number = float(value) if type(value) in (int, float) else None
        if name in AMOUNT_COLUMNS:
            return number
        if name == "num_urgent_words":
            return _to_int_or_none(number)
        if name == "is_remote":
            return value if isinstance(value, bool) else None
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    return tuple(
        cast_value(name, document.get(key))
        for name, key in SOURCE_KEY_BY_COLUMN.items()
    )


def parse_scraped_postings(csv_text: str) -> list[tuple]:
    """Return the posting fields of each valid record in a scraper CSV file."""

    def cast_cell(name: str, cell: str) -> object:
        if name == "is_remote":
            return {"True": True, "False": False}.get(cell)
        if name not in (*AMOUNT_COLUMNS, "num_urgent_words"):
            return cell.replace("\\\\", "\\") or None
        try:
            number = float(cell) if math.isfinite(float(cell)) else None
        except ValueError:
            return None
        return number if name in AMOUNT_COLUMNS else _to_int_or_none(number)

    csv.field_size_limit(max(csv.field_size_limit(), len(csv_text)))
    records = [
        record for record in csv.reader(io.StringIO(csv_text, newline="")) if record
    ]
    if csv_text.count('"') % 2 or not csv_text.endswith("\n"):
        records = records[:-1]
    header, *body = records or [[]]
    rows = (
        dict(zip(header, cells, strict=True))
        for cells in body
        if len(cells) == len(header)
    )
    column_mapping = SOURCE_KEY_BY_COLUMN.items()
    return [
        tuple(cast_cell(name, row.get(key, "")) for name, key in column_mapping)
        for row in rows
    ]


def split_words(text: str) -> list[str]:
    words = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while text and words and not words[-1]:
        words.pop()
    return words


def presence_matrix(
    texts: Sequence[str], terms: Sequence[str] | None = None
) -> np.ndarray:
    term_sets = [set(split_words(text)) for text in texts]
    terms = sorted(set().union(*term_sets)) if terms is None else terms
    return np.array(
        [[term in term_set for term in terms] for term_set in term_sets], dtype=float
    )


def fit_ridge(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize mean squared error plus the L2 penalty."""
    centered = features - features.mean(0)
    gram = centered.T @ centered / len(labels) + penalty * np.eye(features.shape[1])
    weights = np.linalg.solve(gram, centered.T @ labels / len(labels))
    return weights, labels.mean() - features.mean(0) @ weights


def fit_predict_tree(
    features: np.ndarray, labels: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a greedy regression tree and return its predictions on the training data."""

    def squared_error(mask: np.ndarray) -> float:
        return labels[mask].var() * mask.sum() + labels[~mask].var() * (~mask).sum()

    predictions = np.full(len(labels), labels.mean())
    splits = [column > 0 for column in features.T if 0 < column.sum() < len(labels)]
    if depth and splits:
        best_split = min(splits, key=squared_error)
        for mask in (best_split, ~best_split):
            predictions[mask] = fit_predict_tree(
                features[mask], labels[mask], depth - 1
            )
    return predictions
