"""Data splitting, feature scaling, training, scoring and evaluation for the two outage models."""
