"""Default parameters of the workload.

Every value here is a default of some function argument; callers can override each one.
"""

# Fiscal years whose releases are dropped before labelling.
EXCLUDED_FISCAL_YEARS = (1999, 2015, 2016, 2017, 2018)

# Inclusive span of trading days that price ingest keeps.
PRICE_SPAN_START = "2000-01-01"
PRICE_SPAN_END = "2014-12-31"

# Indicator periods, counted in bars.
SMA_PERIOD = 20
EMA_PERIOD = 10
MOMENTUM_PERIOD = 1

# Model inputs in order; yr is kept on examples but is not an input.
MODEL_INPUTS = ("qtr", "up_day", "p_over_20", "p_over_10_ema", "p_mom_1", "v_mom_1")
FEATURE_FLAGS = ("up_day", "p_over_20", "p_over_10_ema", "p_mom_1", "v_mom_1")
EXAMPLE_COLUMNS = ("yr", "qtr") + FEATURE_FLAGS + ("target",)

# Train/holdout split.
SPLIT_WEIGHTS = (0.8, 0.2)
SPLIT_SEED = 99

# Random forest settings.
FOREST_TREES = 15
FOREST_DEPTH = 5
FOREST_BINS = 50

# Decision tree settings.
TREE_DEPTH = 5
TREE_BINS = 32

# Logistic regression settings: no intercept, no regularization.
LOGISTIC_MAX_ITER = 100

# Class names of the classification report.
CLASS_NAMES = {0: "not-beat:0", 1: "beat:1"}
