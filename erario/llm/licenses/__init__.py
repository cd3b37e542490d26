"""License detection: a paragraph classifier predicts the license family, and template matching confirms it."""

from erario.llm.licenses.scanning import scan_licenses, train_license_model

__all__ = ["scan_licenses", "train_license_model"]
