"""Customer segmentation and similar-product search on Apache Spark."""

__version__ = "0.1.0"
