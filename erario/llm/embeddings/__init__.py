"""Near-duplicate detection for embeddings, using E8 lattice LSH and cosine similarity verification."""

from erario.llm.embeddings.linking import link_embeddings

__all__ = ["link_embeddings"]
