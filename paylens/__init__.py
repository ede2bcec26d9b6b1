"""Clean, explore, model and score salary data on Apache Spark."""
