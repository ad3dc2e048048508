"""DataFrame operators for preparing tables and for fitting, testing and scoring quantile models."""
