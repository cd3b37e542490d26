"""Near-duplicate removal using DartMinHash signatures, LSH banding and exact verification of candidate pairs."""

from erario.llm.minhash.classes import drop_near_copies, find_near_copies

__all__ = ["drop_near_copies", "find_near_copies"]
