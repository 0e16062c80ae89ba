"""Models learned from normalized comments: classification, topics, clusters, word vectors."""
