"""Models trained with MLlib. Each predictive model is evaluated on a later holdout period."""
