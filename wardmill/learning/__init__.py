"""Spark ML models for risk and charge prediction, segmentation, effect estimation and topics."""
