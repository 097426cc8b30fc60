"""DataFrame-to-DataFrame operators: conform, score, rank, detect outliers,
audit, and summarise. None of them starts an action or creates a session."""
