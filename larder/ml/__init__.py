"""Models trained on the prepared reviews, products and embeddings."""
