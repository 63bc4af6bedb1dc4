"""Streaming jobs. Each checkpoints its progress and applies every micro-batch exactly once."""
