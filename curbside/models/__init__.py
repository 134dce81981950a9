"""Models trained on the stored requests.

Each model is trained on the requests before a cutoff date, saved, then reloaded to score later requests.
Its evaluation metrics on that holdout set are logged and stored alongside the model.
"""
