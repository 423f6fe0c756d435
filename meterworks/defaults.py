"""Default job settings. Each can be overridden through function arguments."""

# Anomaly detection: standard deviations above the mean, and the maximum allowed model error.
SIGMA_THRESHOLD = 3
ERROR_LIMIT_KW = 1.5

# Exploration: peak power cap, report sizes and sampling fraction.
PEAK_CAP_KW = 12.0
TOP_PEAKS = 10
TOP_ANOMALIES = 20
HISTOGRAM_BINS = 50
SAMPLE_FRACTION = 0.01

# Training: train/test split and random forest hyperparameters.
SEED = 42
TRAIN_FRACTION = 0.8
FOREST_TREES = 50
FOREST_DEPTH = 10
FOREST_BINS = 32

# Streaming: rows per exported batch file, and rows shown per micro-batch.
BATCH_ROWS = 5000
PREVIEW_ROWS = 20
