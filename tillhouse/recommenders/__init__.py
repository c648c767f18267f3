"""Product recommenders: a weighted hybrid, a boosted ranker, a neural model and their combinations."""
