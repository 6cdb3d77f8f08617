"""Tarn: PySpark jobs for a layered data lake of text reviews and personal data."""

__version__ = "0.1.0"
