"""Word embeddings, text classifiers and nearest-neighbour search for imputing missing labels."""
