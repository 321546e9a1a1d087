"""Brute-force Python reference implementations for results that can't be expressed in SQL."""

import csv
import json
import math
import re
import statistics
from datetime import datetime

import numpy as np

from dealsieve.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    BINARY_FEATURES,
    INTEGER_FEATURES,
    NUMERIC_FEATURES,
)


def is_finite(value):
    return value is not None and math.isfinite(value)


def parse_csv_record(line, schema, null_values):
    """Parse a CSV line into typed fields, or return None if it is malformed."""
    fields = next(csv.reader([line]), [])
    if line.count('"') % 2 or len(fields) != len(schema):
        return None
    try:
        return {
            name: None if text in null_values else _parse_csv_field(text, data_type)
            for (name, data_type), text in zip(schema.items(), fields, strict=True)
        }
    except (ValueError, KeyError):
        return None


def _parse_csv_field(text, data_type):
    if data_type == "string":
        return text
    if data_type == "boolean":
        return {"True": True, "False": False}[text]
    if data_type == "timestamp":
        if not re.fullmatch(
            r"[\d-]{10}T[\d:]{8}(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)", text
        ):
            raise ValueError(text)
        return datetime.fromisoformat(text)
    number = float(text)
    if set(text) - set("0123456789+-.eE") or not math.isfinite(number):
        raise ValueError(text)
    if data_type == "int" and not (number.is_integer() and -(2**31) <= number < 2**31):
        raise ValueError(text)
    return int(number) if data_type == "int" else number


def parse_request(body):
    """Parse a request body and return its features and validation errors."""
    payload = _parse_strict_json(body)
    if not isinstance(payload, dict):
        return {}, ["body:malformed"]
    features, errors = {}, []
    for name in FEATURES:
        features[name], error = _parse_json_field(name, payload.get(name))
        if error:
            errors.append(f"{name}:{error}")
    return features, errors


def valid_requests(requests):
    """Deduplicate raw requests by ID and return the valid ones with their parsed features."""
    parsed_by_id = {
        row["request_id"]: (row, *parse_request(row["body"])) for row in requests
    }
    return [
        row | features for row, features, errors in parsed_by_id.values() if not errors
    ]


def _parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return None


def _parse_json_field(name, value):
    if value is None:
        return None, "missing"
    if name in CATEGORICAL_FEATURES:
        return value, None if isinstance(value, str) else "type"
    if (
        isinstance(value, str)
        and value == value.strip()
        and isinstance(_parse_strict_json(value), float)
    ):
        value = float(value)
    if (
        not isinstance(value, float | bool)
        or not math.isfinite(value)
        or (name in INTEGER_FEATURES and value % 1)
    ):
        return None, "type"
    min_values = {
        "team_size": 1,
        "initial_funding_amount": 0,
        "months_since_founded": 0,
        "burn_rate": 0,
    }
    in_range = (
        value in (0, 1)
        if name in BINARY_FEATURES
        else value >= min_values.get(name, -math.inf)
    )
    return float(value), None if in_range else "range"


def find_leaf_index(nodes, features):
    """Traverse a tree with the given features and return the leaf node's index."""
    node_index = 0
    while (node := nodes[node_index])["feature"] is not None:
        value = features[node["feature"]]
        if node["category"] is not None:
            value = int(value == node["category"])
        node_index = (
            node["left_child"] if value <= node["threshold"] else node["right_child"]
        )
    return node_index


def predict_forest_probability(trees, features):
    return sum(
        tree["nodes"][find_leaf_index(tree["nodes"], features)]["probability"]
        for tree in trees
    ) / len(trees)


def build_response(trees, features):
    """Build the expected response for a valid request."""
    probability = predict_forest_probability(trees, features)
    confidence_index = sum(
        probability >= threshold for threshold in (0.15, 0.30, 0.50, 0.70)
    )
    return {
        "prediction": int(probability >= 0.5),
        "probability": math.floor(probability * 1e4 + 0.5) / 1e4,
        "confidence": ["Very Low", "Low", "Medium", "High", "Very High"][
            confidence_index
        ],
        "flagged_for_review": features["sector"] == "EdTech"
        or features["location"] == "Singapore",
        "model_version": trees[0]["run_id"],
    }


class FeatureEncoder:
    """Median imputer and one-hot encoder fitted on a list of training rows."""

    def __init__(self, train):
        self.medians = {
            name: statistics.median(
                [row[name] for row in train if is_finite(row[name])] or [0]
            )
            for name in NUMERIC_FEATURES
        }
        self.levels = [
            (name, value)
            for name in CATEGORICAL_FEATURES
            for value in sorted({row[name] for row in train} - {None})
        ]
        self.names = [
            *NUMERIC_FEATURES,
            *(f"{name}_{value}" for name, value in self.levels),
        ]

    def filled(self, row):
        return row | {
            name: self.medians[name]
            for name in NUMERIC_FEATURES
            if not is_finite(row[name])
        }

    def inputs(self, row):
        row = self.filled(row)
        return [float(row[name]) for name in NUMERIC_FEATURES] + [
            float(row[name] == value) for name, value in self.levels
        ]


def auc(rows, score_col="probability", label="true_label"):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positives, negatives = (
        np.array([row[score_col] for row in rows if row[label] == value])
        for value in (1, 0)
    )
    if not positives.size or not negatives.size:
        return None
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def metrics(rows, score_col="probability", id_col="startup_id"):
    """Compute the six classification metrics for scored rows."""
    predicted_positives = [row["true_label"] for row in rows if row[score_col] >= 0.5]
    n_positive = sum(row["true_label"] for row in rows)
    top_rows = sorted(rows, key=lambda row: (-row[score_col], row[id_col]))[:100]
    return {
        "accuracy": statistics.fmean(
            (row[score_col] >= 0.5) == row["true_label"] for row in rows
        ),
        "precision_score": sum(predicted_positives) / max(1, len(predicted_positives)),
        "recall_score": sum(predicted_positives) / max(1, n_positive),
        "f1_score": 2
        * sum(predicted_positives)
        / max(1, len(predicted_positives) + n_positive),
        "auc": auc(rows, score_col),
        "precision_at_100": statistics.fmean(row["true_label"] for row in top_rows),
    }
