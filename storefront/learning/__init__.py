"""ML models trained on the shop's history, using only data from before their cut-off dates."""
