"""Trigger handling shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g. {"availableNow": True}."""
    return writer.trigger(**trigger) if trigger else writer
