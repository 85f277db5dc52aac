"""Feedmart loads recurring CSV feeds of client inquiries into a star schema using Spark."""

__version__ = "0.1.0"
