"""Supervised document classification on Spark: load, audit, train, evaluate and monitor."""

from doclabel.corpus import Corpus

__all__ = ["Corpus"]
