"""Constants shared by every job: feature order, defaults, thresholds, classes."""

from __future__ import annotations

# The eight model features, in the fixed order used for training and scoring.
FEATURES = ["pm25", "pm10", "no2", "so2", "co", "o3", "temperature", "humidity"]

# Values given to absent scoring-request inputs, by feature.
REQUEST_DEFAULTS = {
    "pm25": 25.0,
    "pm10": 50.0,
    "no2": 30.0,
    "so2": 10.0,
    "co": 1.5,
    "o3": 40.0,
    "temperature": 28.0,
    "humidity": 65.0,
}
DEFAULT_LOCATION = "Metro Manila"

# Risk classes in alphabetical order; a class code is its index here.
CLASSES = ["High", "Low", "Moderate"]

# Risk level upper bounds on pm25 (inclusive): Low up to 12, Moderate up to 35.4.
RISK_LOW_MAX = 12.0
RISK_MODERATE_MAX = 35.4

# Rule-based scorer used when no model exists: confidence and percentages per class.
RULE_CONFIDENCE = {"Low": 95.0, "Moderate": 90.0, "High": 85.0}
RULE_PROBABILITIES = {
    "Low": {"low": 90.0, "moderate": 8.0, "high": 2.0},
    "Moderate": {"low": 10.0, "moderate": 85.0, "high": 5.0},
    "High": {"low": 2.0, "moderate": 8.0, "high": 90.0},
}
RULE_MODEL_ACCURACY = 85.0

MODEL_NAME = "Decision Tree Classifier"
RULE_MODEL_NAME = "Rule-Based System"
MODEL_DESCRIPTION = (
    "Gini decision tree (depth at most 5) over eight standardized pollutant and "
    "weather readings, trained with balanced class weights on a stratified 80/20 split; "
    "predicts the PM2.5 risk level Low, Moderate or High."
)
RULE_DESCRIPTION = "Fixed PM2.5 thresholds: Low up to 12, Moderate up to 35.4, High above."

# Tree settings.
SEED = 42
TEST_FRACTION = 0.2
MAX_DEPTH = 5
MIN_ROWS_PER_LEAF = 5
MAX_BINS = 2048
CV_FOLDS = 5

# Stand-in distributions for wholly absent feature columns: (kind, mu, sigma).
# pm10 is derived as 2 * pm25 instead of drawn.
BACKFILL_DRAWS = {
    "no2": ("lognormal", 1.5, 0.4),
    "so2": ("lognormal", 1.5, 0.4),
    "co": ("lognormal", 1.5, 0.4),
    "o3": ("lognormal", 1.5, 0.4),
    "temperature": ("normal", 28.0, 3.0),
    "humidity": ("normal", 70.0, 10.0),
}

# Distributions of the synthetic fallback readings: (kind, mu, sigma).
SYNTHETIC_DRAWS = {
    "pm25": ("lognormal", 2.5, 0.5),
    "pm10": ("lognormal", 3.0, 0.4),
    "no2": ("lognormal", 2.0, 0.3),
    "so2": ("lognormal", 1.5, 0.3),
    "co": ("lognormal", 0.5, 0.2),
    "o3": ("lognormal", 2.0, 0.3),
    "temperature": ("normal", 28.0, 3.0),
    "humidity": ("normal", 70.0, 10.0),
}
SYNTHETIC_ROWS = 1000
