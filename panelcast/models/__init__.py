"""Model training and inference, with DataFrames as input and output.

A *pooled* model trains on all series at once: each task aggregates its rows, and only those
fixed-size aggregates are merged. A *per-series* model is partitioned by series, or by series and
trial, and each task fits a batch of them with vectorized array operations.
"""
