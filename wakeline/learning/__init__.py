"""Machine learning on tracks: cross-validated gear classifiers, embeddings, clustering and nearest neighbours."""
