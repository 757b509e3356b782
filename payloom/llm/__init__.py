"""Prepare text and embeddings for LLM training: filtering, deduplication, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
