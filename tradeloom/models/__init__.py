"""Prediction, segmentation and risk scoring models trained on the stored tables."""
