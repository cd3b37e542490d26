"""Remove long duplicate substrings using suffix arrays built by external-memory induced sorting."""

from erario.llm.repeats.passages import remove_repeats

__all__ = ["remove_repeats"]
