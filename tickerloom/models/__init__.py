"""Models trained with Spark ML, and text scorers built on them."""
