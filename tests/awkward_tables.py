"""Small synthetic input tables covering the edge cases their schemas allow."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from dealsieve.features import (
    CATEGORICAL_FEATURES,
    DEFAULTS,
    BINARY_FEATURES,
    INTEGER_FEATURES,
    NUMERIC_FEATURES,
)

MONDAY = datetime(2025, 1, 6, tzinfo=UTC)
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "saas",
    "SaaS ",
    "Santé",
    "Santé",
    'a,"b"',
    "￮",
    "\U0001f680",
    "<b>",
    "x" * 300,
]
TYPICAL_STRINGS = {
    "sector": ["SaaS", "SaaS", "EdTech", "AI", "Fintech"],
    "location": ["NYC", "NYC", "Singapore", "Berlin"],
    "funding_stage": ["Pre-seed", "Seed", "Series A", "Grant", "Bridge"],
    "founder_background": ["Technical", "Mixed"],
    "team_diversity": ["Low", "High"],
}

STAGE_RANGES = [
    {
        "funding_stage": stage,
        "stage_index": index,
        "min_funding": low,
        "max_funding": high,
    }
    for index, (stage, low, high) in enumerate(
        [
            ("Grant", 0.0, 0.0),
            ("Pre-seed", 100.0, 750.0),
            ("Seed", 500.0, 2500.0),
            ("Series A", 2000.0, 5000.0),
        ]
        + [("Unused", 1.0, 2.0)]
    )
]


def split(feature, threshold, left, right, category=None):
    return {
        "feature": feature,
        "category": category,
        "threshold": threshold,
        "left_child": left,
        "right_child": right,
    }


def leaf(probability):
    return {"probability": probability}


FOREST_TREES = [
    {"tree_id": tree_id, "run_id": "made-up-run", "nodes": nodes}
    for tree_id, nodes in enumerate(
        [
            [leaf(0.5)],
            [split("pmf_score", 0.5, 2, 1), leaf(1.0), leaf(0.0)],
            [
                split("sector", 0.5, 1, 2, "SaaS"),
                split("team_size", 8.0, 4, 3),
                leaf(0.75),
                leaf(0.5),
                leaf(0.0625),
            ],
            [
                split("location", 0.0, 1, 2, ""),
                split("funding_stage", 0.5, 3, 4, "Series A"),
            ]
            + [leaf(0.0), leaf(0.25), leaf(1.0)],
        ]
    )
]


def build_tables(seed=1, n_rows=400):
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(random.Random(seed))
    ids = range(n_rows)
    return {
        "stage_ranges": STAGE_RANGES,
        "forest_trees": FOREST_TREES,
        "startups": [
            {
                "startup_id": i,
                **generator.features(whole=True),
                "high_traction": generator.label(),
            }
            for i in ids
        ],
        "pitches": [generator.pitch(i) for i in ids],
        "applicants": [generator.application(i) for i in ids],
        "score_requests": generator.with_copies([generator.request(i) for i in ids]),
        "model_scores": generator.with_copies(generator.scores(n_rows)),
        "prediction_log": [generator.log_row(i - 5) for i in range(3 * n_rows + 1)],
        "outcomes": generator.with_copies([generator.report(i) for i in ids]),
        "experiment_runs": [generator.run(i) for i in ids],
        "startup_lines": [],
        "log_lines": [],
    }


class _RowGenerator:
    def __init__(self, rng):
        self.random, self.pick = rng, rng.choice

    def sometimes(self, typical_value, edge_cases, share=0.15):
        return self.pick(edge_cases) if self.random.random() < share else typical_value

    def with_copies(self, rows):
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + rows[:1] * (len(rows) // 2)
        )
        self.random.shuffle(rows)
        return rows

    def text(self, name):
        return self.sometimes(self.pick(TYPICAL_STRINGS[name]), EDGE_CASE_STRINGS)

    def label(self):
        return self.sometimes(self.pick([0, 0, 1]), [None, -1, 2])

    def company(self):
        return self.sometimes(self.random.randrange(300), [7], share=0.35)

    def time(self):
        midnight_offset = timedelta(
            microseconds=self.pick([-1, 0, 0, 1, 9 * 3600 * 10**6])
        )
        return MONDAY + timedelta(days=self.random.randrange(10)) + midnight_offset

    def features(self, whole):
        row = {name: self.text(name) for name in CATEGORICAL_FEATURES}
        for name in NUMERIC_FEATURES:
            if name in INTEGER_FEATURES:
                typical_value = (
                    self.random.randrange(2)
                    if name in BINARY_FEATURES
                    else self.random.randrange(1, 15)
                )
                edge_cases = [None, -1, 0, 2, 2**31 - 1] + (
                    []
                    if whole
                    else [
                        *NULL_AND_NON_FINITE_VALUES,
                        7.8,
                        -0.5,
                        2.0**31,
                        -(2.0**31) - 0.5,
                    ]
                )
                row[name] = self.sometimes(typical_value, edge_cases, share=0.08)
            else:
                row[name] = self.sometimes(
                    self.random.randrange(11) / 10,
                    [*NULL_AND_NON_FINITE_VALUES, -0.0, -3.5, 1e-300, 3e6, 2e6],
                )
        return row | {"investor_quality": self.pick(NULL_AND_NON_FINITE_VALUES)}

    def pitch(self, pitch_id):
        return {
            "pitch_id": pitch_id,
            **{
                name: self.text(name)
                for name in ("funding_stage", "sector", "location")
            },
            "initial_funding_amount": self.sometimes(
                self.pick(
                    [
                        750.0,
                        1500.0,
                        1500.0,
                        1900.0,
                        2250.0,
                        self.random.uniform(0, 6000),
                    ]
                ),
                [*NULL_AND_NON_FINITE_VALUES, 0.0, -0.0, -40.0],
            ),
            "team_size": self.sometimes(self.pick([2, 5, 5, 20]), [None, 0, -1, 21]),
            "months_since_founded": self.sometimes(
                self.pick([3, 18, 19, 36]), [None, 0, -2, 37]
            ),
            "high_traction": self.label(),
        }

    def application(self, application_id):
        metadata = {
            "company_id": self.sometimes(self.company(), [None]),
            "submitted_at": self.time(),
        }
        return {
            "application_id": application_id,
            **metadata,
            **self.features(whole=False),
        }

    def request(self, request_id):
        payload = DEFAULTS | {
            name: self.text(name) for name in ("sector", "location", "funding_stage")
        }
        payload["pmf_score"] = self.sometimes(
            self.random.randrange(11) / 10, ["0.7", "high", None, True]
        )
        payload["team_size"] = self.sometimes(
            self.random.randrange(1, 15), [0, 4.0, 4.5, 2**40]
        )
        body = json.dumps(payload, ensure_ascii=self.pick([True, False]))
        body = self.sometimes(body, [None, body[:50], f"[{body}]"], share=0.05)
        return {"request_id": request_id, "received_at": self.time(), "body": body}

    def scores(self, n_startups):
        models = {
            "logistic_regression": self.random.random,
            "decision_tree": lambda: self.pick([0.0, 0.29, 0.5, 0.57, 0.58, 1.0]),
            "random_forest": lambda: self.random.randrange(101) / 100,
            "Constant": lambda: 0.25,
        }
        rows = [
            {
                "startup_id": startup_id,
                "model_name": name,
                "split": self.sometimes("val", ["train", "test", "Val"]),
                "true_label": self.label(),
                "probability": self.sometimes(
                    score_fn(), [*NULL_AND_NON_FINITE_VALUES, -1.0, 1.5], share=0.05
                ),
            }
            for name, score_fn in models.items()
            for startup_id in range(n_startups + 10)
        ]
        single_class_row = {
            "model_name": "one_class",
            "split": "val",
            "true_label": 0,
            "probability": 0.05,
        }
        return rows + [{"startup_id": 1, **single_class_row}]

    def log_row(self, log_id):
        return {
            "log_id": log_id,
            "company_id": self.sometimes(self.company(), [None], share=0.05),
            "ts": self.sometimes(self.time(), [None], share=0.05),
            **{
                name: self.text(name)
                for name in ("sector", "location", "funding_stage")
            },
            "team_size": self.sometimes(6, [None]),
            "initial_funding": self.sometimes(
                self.random.lognormvariate(13, 2),
                [*NULL_AND_NON_FINITE_VALUES, 0.0, -0.0, -5.0],
                share=0.3,
            ),
            "prediction": self.sometimes(self.pick([0, 1]), [None, 2], share=0.05),
            "probability": self.sometimes(
                self.random.randrange(21) / 20,
                [*NULL_AND_NON_FINITE_VALUES, -1.0, 1.5],
                share=0.1,
            ),
            "flagged": self.pick([True, False, None]),
            "high_traction": self.label(),
        }

    def report(self, report_id):
        return {
            "report_id": report_id,
            "company_id": self.company(),
            "reported_at": self.time(),
            "team_size_at_pitch": self.sometimes(4, [None, 0, -1, 2**31 - 1]),
            "team_size_now": self.sometimes(5, [None, 4, 0, -(2**31)]),
            "revenue": self.sometimes(
                500_000.0, [*NULL_AND_NON_FINITE_VALUES, 499_999.99, -1.0], share=0.3
            ),
            "mrr": self.sometimes(
                25_000.0, [*NULL_AND_NON_FINITE_VALUES, 24_999.0, 0.0], share=0.3
            ),
        }

    def entries(self, keys, values):
        entries = [
            {"key": self.pick(keys), "value": self.pick(values)}
            for _ in range(2 * len(keys))
        ]
        return self.sometimes(entries, [None, [], [None, *entries]])

    def run(self, run_number):
        metrics = [
            "val_precision_at_100",
            "precision_at_100",
            "val_auc",
            "auc_roc",
            "train_auc",
            "val_f1",
            "f1_score",
        ]
        model_types = [
            "Random Forest",
            "random forest",
            "Decision Tree",
            "Élastic Net",
            "",
            None,
        ]
        return {
            "run_id": f"{self.random.getrandbits(16):04x}-{run_number}",
            "experiment_name": self.sometimes(
                f"trial {self.random.randrange(30)}", ["nightly"], share=0.35
            ),
            "started_at": self.time(),
            "status": self.sometimes("FINISHED", ["FAILED", "finished", "RUNNING"]),
            "params": self.entries(
                ["max_depth", "n_estimators", None], ["10", "None", " 5", None]
            ),
            "tags": self.entries(["model_type", "Model_Type"], model_types),
            "metrics": self.entries(
                [*metrics, "n_features"],
                [0.3, 0.35, 0.4, 0.4, 0.62, *NULL_AND_NON_FINITE_VALUES],
            ),
        }
