"""Score documents with a hidden Markov language model trained on the corpus."""

from erario.llm.language_model.scoring import score_with_hmm

__all__ = ["score_with_hmm"]
