"""MLlib model training, selection, ensembles, evaluation and scoring."""
