"""Preparing text and vectors for training language models, as Spark jobs."""
