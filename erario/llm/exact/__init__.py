"""Exact deduplication, using Patricia tries to select the canonical document for each text."""

from erario.llm.exact.owners import drop_exact_copies, find_exact_copies

__all__ = ["drop_exact_copies", "find_exact_copies"]
