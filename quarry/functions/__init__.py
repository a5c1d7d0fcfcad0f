"""Scalar column expressions shared by the jobs."""

from quarry.functions.scalar import epoch_to_timestamp, line_amount, parse_invoice_date, round_mean, unit_hash

__all__ = ["epoch_to_timestamp", "line_amount", "parse_invoice_date", "round_mean", "unit_hash"]
