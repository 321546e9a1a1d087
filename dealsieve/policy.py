"""Business thresholds for classifying scores and evaluating metrics."""

SEED = 42

# Analysts can review about this many companies a week, which makes precision at 100 the primary metric.
SHORTLIST_SIZE = 100

DECISION_THRESHOLD = 0.5

# Minimum probability for each confidence band, in descending order.
CONFIDENCE_BANDS = {
    "Very High": 0.70,
    "High": 0.50,
    "Medium": 0.30,
    "Low": 0.15,
    "Very Low": 0.0,
}

# The deployed model is known to underperform in these segments, so their predictions get a manual review.
REVIEW_SEGMENTS = {"sector": ("EdTech",), "location": ("Singapore",)}

# Precision at 100 benchmarks: the analysts' heuristic, the minimum for deployment, near target, and the target.
HEURISTIC_PRECISION = 0.30
MINIMUM_PRECISION = 0.315
CLOSE_PRECISION = 0.35
TARGET_PRECISION = 0.40

# Fairness: the minimum precision for every segment, and limits on the disparity between segments.
PRECISION_FLOOR = 0.30
MAX_VARIATION_PCT = 15
MATERIAL_TIER_GAP = 0.05
MAX_TIER_GAP = 0.15

# Minimum number of rows required to evaluate a segment.
MIN_AUDIT_ROWS = 10
MIN_LIVE_ROWS = 5

# Monitoring: the change in positive rate that triggers an alert, and the distance threshold for drift.
RATE_ALERT_GAP = 0.10
DRIFT_THRESHOLD = 0.1
