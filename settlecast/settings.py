"""Business constants shared by all jobs and used as parameter defaults."""

# Minimum traded volume, in contracts, for a settled market to be eligible for modelling.
MIN_VOLUME = 100

# Number of equal time steps in a market's lifetime.
N_STEPS = 100

# Default price (in cents) and YES taker ratio for a market with no trade data yet.
NEUTRAL_PRICE = 50
NEUTRAL_TAKER_RATIO = 0.5

# First day (UTC) of the test period for the summary models and the trajectory models.
SUMMARY_CUTOFF = "2025-01-01"
TRAJECTORY_CUTOFF = "2025-10-01"

# Cutoff steps at which a trajectory is summarised for the prefix models.
PREFIX_STEPS = (50, 60, 70, 80, 90)

N_FOLDS = 3
SEED = 42

# Numeric feature columns of the market summary, in model input order.
SUMMARY_FEATURES = (
    "last_yes_price",
    "avg_yes_price",
    "price_std",
    "price_slope",
    "total_volume",
    "trade_count",
    "taker_yes_ratio",
    "market_duration_hours",
)

# Names that appear in reports.
BASELINE = "Naive Baseline"
ALL_CATEGORIES = "(all)"
TRAIN = "train"
TEST = "test"
