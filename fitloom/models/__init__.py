"""Models. Spark reduces the rows to sufficient statistics; only model-sized results are collected."""
