"""DataFrame operators of the churn-model lifecycle."""
