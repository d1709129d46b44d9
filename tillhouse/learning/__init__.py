"""Machine learning models, each trained on historical shop data and evaluated on a later holdout period."""
