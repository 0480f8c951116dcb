"""MLlib feature encoding, models, evaluation and image featurisation."""
