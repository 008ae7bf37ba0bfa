"""Statistical models of the vote, fitted on ballot counts aggregated in Spark."""
