"""Postlytics: cleaning, reporting and classification of social-media posts on Spark."""

__version__ = "0.1.0"
