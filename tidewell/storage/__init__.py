"""Storage layer: atomically published Parquet datasets and shared scratch space."""
