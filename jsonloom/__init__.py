"""jsonloom: land raw JSON, explore it, query it by path, key and containment,
convert it to typed rows and normalise it into dimension, bridge and analysis
tables, all as Spark DataFrame jobs over the VARIANT type."""

__version__ = "0.1.0"
