"""Feature encoding, classifiers, tuning and model persistence."""
