"""Whole-table transforms and aggregations over telemetry DataFrames."""
