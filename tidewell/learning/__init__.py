"""Models trained on the shop's data. Predictive models are evaluated on a later holdout period."""
