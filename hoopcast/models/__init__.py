"""Model fits: each is a distributed Spark job returning only parameters."""
