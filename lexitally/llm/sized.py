"""Broadcast joins behind a check of the table's size."""

from __future__ import annotations

from lexitally.operators.sized import broadcast_if_small

__all__ = ["broadcast_if_small"]
