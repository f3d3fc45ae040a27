"""The four-class post classifier: features, training, storage, scoring and experiments."""
