"""The 22 features that describe a company at pitch time, and the label that models predict."""

import math

LABEL = "high_traction"
UNKNOWN_LABEL = -1

CATEGORICAL_FEATURES = (
    "sector",
    "location",
    "funding_stage",
    "founder_background",
    "team_diversity",
)
NUMERIC_FEATURES = (
    "initial_funding_amount",
    "team_size",
    "months_since_founded",
    "capital_efficiency",
    "market_timing",
    "pmf_score",
    "cac_efficiency",
    "burn_rate",
    "network_strength",
    "founder_commitment",
    "technical_moat",
    "revenue_growth",
    "has_customers",
    "prev_experience",
    "investor_quality",
    "tier1_location",
    "hot_sector",
)
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

BINARY_FEATURES = ("has_customers", "tier1_location", "hot_sector")
INTEGER_FEATURES = ("team_size", "months_since_founded", *BINARY_FEATURES)
RATING_FEATURES = tuple(
    name
    for name in NUMERIC_FEATURES
    if name
    not in (*INTEGER_FEATURES, "initial_funding_amount", "burn_rate", "revenue_growth")
)

# Features used to segment model audits and monitoring.
SEGMENT_DIMENSIONS = ("sector", "location")

# Inclusive bounds that a scoring request must satisfy.
REQUEST_BOUNDS = {
    "initial_funding_amount": (0, math.inf),
    "team_size": (1, math.inf),
    "months_since_founded": (0, math.inf),
    "burn_rate": (0, math.inf),
    **dict.fromkeys(BINARY_FEATURES, (0, 1)),
}

# Defaults used to impute missing values in an application.
DEFAULTS = {
    "sector": "SaaS",
    "location": "NYC",
    "funding_stage": "Seed",
    "founder_background": "Technical",
    "team_diversity": "Medium",
    "initial_funding_amount": 500_000.0,
    "team_size": 8,
    "months_since_founded": 12,
    "burn_rate": 50_000.0,
    "revenue_growth": 0.2,
    **dict.fromkeys(BINARY_FEATURES, 0),
    **dict.fromkeys(RATING_FEATURES, 0.5),
}

# Categories encoded in the scoring service's fixed input vector, in vector order.
SERVICE_VOCABULARY = {
    "sector": (
        "AI/ML",
        "Biotech",
        "Climate",
        "Consumer",
        "EdTech",
        "Fintech",
        "Hardware",
        "Healthcare",
        "SaaS",
    ),
    "location": (
        "Austin",
        "Berlin",
        "Boston",
        "London",
        "NYC",
        "Remote",
        "Silicon Valley",
        "Singapore",
        "Tel Aviv",
        "Toronto",
    ),
    "funding_stage": ("Pre-seed", "Seed", "Series A"),
    "founder_background": ("Technical", "Business", "Mixed", "Academic"),
    "team_diversity": ("Low", "Medium", "High"),
}
