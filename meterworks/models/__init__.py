"""Training, persistence and inference for active power models."""
