"""Structured Streaming jobs of the click lake."""

from adlake.streaming.gold_stream import GoldChangelog, silver_to_gold_stream
from adlake.streaming.jobs import LakeStreams, drain, log_to_bronze, log_to_silver

__all__ = ["GoldChangelog", "LakeStreams", "drain", "log_to_bronze", "log_to_silver", "silver_to_gold_stream"]
