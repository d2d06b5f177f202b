"""Model families. Rows stay on the executors; only bounded-size aggregates and weights are transferred."""
