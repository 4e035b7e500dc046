"""Prepare text corpora for training language models."""
