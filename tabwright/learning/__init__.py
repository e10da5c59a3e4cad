"""Training and scoring of feed-forward networks as Spark jobs."""
