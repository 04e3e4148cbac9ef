"""Preparing text for training language models: filtering, de-duplicating, mixing, packing and sharding."""
