"""Census microdata on Spark: decode, nest, correct, validate and publish dwelling, household and person records."""

__version__ = "0.2.0"
