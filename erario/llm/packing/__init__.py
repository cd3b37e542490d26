"""Pack tokenized documents into fixed-capacity training sequences."""

from erario.llm.packing.placement import assemble_sequences, pack_pieces
from erario.llm.packing.tokens import tokenize_pieces

__all__ = ["assemble_sequences", "pack_pieces", "tokenize_pieces"]
