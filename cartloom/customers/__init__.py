"""Customer profile, retention and churn analytics."""
